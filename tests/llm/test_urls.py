from tests.llm.corpus import assert_same_rows, table
from tests.support import make_df, collect_sorted
from tillroll.llm import urls
from tillroll.llm.queries import SITE_RULES

SCHEMA = "page_id long, url string"
RULES = [
    *SITE_RULES,
    *urls.BLOCKLIST_PATTERNS,
    ("site", "Tied.test", "allow"),
    ("site", "Tied.test", "block"),
    ("site", "a+b.test/Do(c", "block"),
    ("pattern", "racke", "block"),
    ("pattern", "^casino^*history^", "allow"),
    ("pattern", None, "block"),
    SITE_RULES[0],
]

# Each case is a URL followed by its expected host, path, rule, pattern and verdict.
CASES = [
    (
        "https://WWW.Example.COM/en/1?x=/y#z",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        None,
        "allow",
    ),
    (
        "http://m.example.com/en/",
        "m.example.com",
        "/en/",
        "example.com/en/",
        None,
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", None, "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None, "allow"),
    (
        "http://a.org/x.net/es/?u=http://b.net/es/",
        "a.org",
        "/x.net/es/",
        None,
        None,
        "allow",
    ),
    (
        "x://net/fr/\n" + "é" * 50_000,
        "net",
        "/fr/\n" + "é" * 50_000,
        "net/fr/",
        None,
        "block",
    ),
    ("http://É.net/es", "É.net", "/es", None, None, "allow"),
    ("http://casino.com/", "casino.com", "/", "com/", None, "allow"),
    ("http://a.org/CASINO", "a.org", "/CASINO", None, "^casino^", "block"),
    ("http://casinos.org/", "casinos.org", "/", None, None, "allow"),
    (
        "http://a.org/casino-history",
        "a.org",
        "/casino-history",
        None,
        "^casino^*history^",
        "allow",
    ),
    ("http://tracker.org/", "tracker.org", "/", None, "racke", "block"),
    ("http://tied.test", "tied.test", "", "Tied.test", None, "block"),
    ("http://tied.testing/", "tied.testing", "/", None, None, "allow"),
    ("http://a+b.test/Do(cs", "a+b.test", "/Do(cs", "a+b.test/Do(c", None, "block"),
    ("example.com/en/", "", "", None, None, "allow"),
    ("", "", "", None, None, "allow"),
    (None, "", "", None, None, "allow"),
]


def test_classify_urls_handles_edge_cases(spark, either_plan):
    expected = [(page_id, *case) for page_id, case in enumerate(CASES)]
    expected += [(1, *CASES[1]), (1, *CASES[0]), (None, *CASES[1])]
    pages = table(spark, [row[:2] for row in expected], SCHEMA)
    assert_same_rows(
        urls.classify_urls(pages, urls.build_rule_table(spark, RULES)), expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = urls.build_rule_table(
        spark, [("site", "example.com/en/ne", "block"), ("pattern", "racke", "block")]
    )
    tokens = make_df(
        spark,
        zip(["", "", "", "example", "example", "com", "com", "en"]),
        "token string",
    )
    index = urls._build_rule_index(rules, tokens).table
    assert collect_sorted(index, "token", "rules.rule") == [
        ("", ["racke"]),
        ("en", ["example.com/en/ne"]),
    ]


def test_classify_urls_handles_empty_pages_or_rules(spark):
    assert (
        urls.classify_urls(
            table(spark, [], SCHEMA), urls.build_rule_table(spark, RULES)
        ).count()
        == 0
    )
    classified = urls.classify_urls(
        table(spark, [(1, "http://a.com/")], SCHEMA),
        urls.build_rule_table(spark, []),
        "block",
    )
    assert collect_sorted(classified, "rule", "verdict") == [(None, "block")]
