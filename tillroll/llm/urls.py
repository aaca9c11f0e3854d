"""URL classification by site and pattern rules, using an inverted index on each rule's rarest token.

Each rule is translated to a regex and indexed by whichever of its literal tokens occurs in the fewest URLs of the
corpus. Joining on a URL's tokens yields a few candidate rules, and only those regexes are evaluated. Rules are stored
in a DataFrame, so blocklists can be large. Only built-in Spark expressions are used.

A ``site`` rule such as ``example.com/en/`` matches that host and its subdomains if the path starts with the rule's.
A ``pattern`` rule can match anywhere in the URL, ignoring ASCII case: ``*`` matches any sequence of characters, and
``^`` matches a character that is not an ASCII letter or digit, or the start or end of the URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillroll.llm.rows import constant_table, lower_ascii
from tillroll.operators.joins import Lookup, lookup_join

# Gambling, adult, pharmacy, spam and advertising sites, and pages with no prose content.
BLOCKLIST_PATTERNS = (
    ("pattern", "^casino^", "block"),
    ("pattern", "^bets^", "block"),
    ("pattern", "^adult^", "block"),
    ("pattern", "^porn^", "block"),
    ("pattern", "^cheap^*pills^", "block"),
    ("pattern", "^spam^", "block"),
    ("pattern", "^ads^", "block"),
    ("pattern", "/wp-login.php", "block"),
    ("pattern", "^add-to-cart=", "block"),
)

_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
_CATCH_ALL_TOKEN = ""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from ``(kind, rule, verdict)`` tuples."""
    return constant_table(spark, rules, "kind string, rule string, verdict string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matched ``rule`` or ``pattern``, and ``verdict`` per row.

    The longest matching site rule takes precedence, then the longest matching pattern, then ``default``. Ties in
    length prefer ``block`` over ``allow``. Rules with a null field are ignored, and duplicate rules count once.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. URLs are never truncated. Rows with a null or duplicate ``page_id`` are each
    classified by their own URL, and empty input returns no rows.
    """
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        url.alias("address"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_REGEX, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_REGEX, 2).alias("path"),
    )
    tokens = array_union(split("lowered", "[^a-z0-9]+"), array(lit(_CATCH_ALL_TOKEN)))
    url_tokens = parsed.select(
        "address", "host", "path", lower_ascii(col("address")).alias("lowered")
    ).withColumn("token", explode(tokens))

    match_target = when(col("is_site"), concat("host", "path")).otherwise(
        col("lowered")
    )
    precedence = struct("is_site", length("rule").alias("length"), "verdict", "rule")
    best_matches = (
        _build_rule_index(rules, url_tokens.select("token"))
        .join(url_tokens)
        .select("address", "host", "path", "lowered", inline("rules"))
        .filter(regexp_like(match_target, col("expression")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.is_site", "best.rule", "best.verdict")
    )
    return lookup_join(parsed, best_matches, ["address"], "left").select(
        "page_id",
        "url",
        "host",
        "path",
        when(col("is_site"), col("rule")).alias("rule"),
        when(~col("is_site"), col("rule")).alias("pattern"),
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> Lookup:
    """Build a lookup from ``token`` to ``rules``. A rule with no complete token is evaluated against every URL."""
    is_site = col("kind") == "site"
    rule = col("rule")
    host = lower_ascii(substring_index(rule, "/", 1))
    path = regexp_extract(rule, "(?s)/.*", 0)
    site_regex = concat(
        lit(r"^(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?![^/])"),
        _escape_regex(path),
    )
    pattern_regex = array_join(
        transform(split(lower_ascii(rule), ""), _pattern_char_to_regex), ""
    )
    # A matching URL is only guaranteed to have a token if the rule requires a separator on both sides of it.
    delimited_rule = when(is_site, concat(lit("."), host, lit("/"), path)).otherwise(
        rule
    )
    tokens = regexp_extract_all(
        lower_ascii(delimited_rule), lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )
    regex = concat(lit("(?s)"), when(is_site, site_regex).otherwise(pattern_regex))
    rule_tokens = (
        rules.select("kind", "rule", "verdict")
        .dropna()
        .withColumns({"is_site": is_site, "expression": regex})
        .withColumn("entry", struct("is_site", "rule", "verdict", "expression"))
        .select("entry", explode(array_append(tokens, _CATCH_ALL_TOKEN)).alias("token"))
    )
    frequencies = (
        Lookup.of_keys(rule_tokens, ["token"])
        .filter(url_tokens)
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    by_rule = lookup_join(rule_tokens, frequencies, ["token"], "left").groupBy("entry")
    by_token = by_rule.agg(min_by("token", sort_key).alias("token")).groupBy("token")
    return Lookup(by_token.agg(collect_list("entry").alias("rules")), ["token"])


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _pattern_char_to_regex(character: Column) -> Column:
    return (
        when(character == "*", ".*")
        .when(character == "^", r"(?:[^a-z0-9]|\A|\z)")
        .otherwise(_escape_regex(character))
    )
