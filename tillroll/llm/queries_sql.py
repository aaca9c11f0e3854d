"""DuckDB reference queries for the exact corpus reports. Input tables must have unique ids."""

from tillroll.llm.queries import SITE_RULES
from tillroll.llm.urls import BLOCKLIST_PATTERNS

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = _LOWERCASE_TEMPLATE.format("coalesce(text, '')")
_ALPHANUMERIC_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
),
windows AS (
    SELECT item, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS phrase
    FROM items WHERE size > 0
),
places AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM places JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM entries x JOIN entries y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

URL_VERDICTS = rf"""
WITH sites(kind, rule, verdict) AS (VALUES {", ".join(map(repr, SITE_RULES))}),
patterns(kind, pattern, verdict) AS (VALUES {", ".join(map(repr, BLOCKLIST_PATTERNS))}),
parsed AS (
    SELECT page_id, {_LOWERCASE_TEMPLATE.format("coalesce(url, '')")} AS lowered,
        regexp_extract(lowered, '://([^/?#]*)', 1) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
fitted AS (
    SELECT *, (
        SELECT arg_max(rule, length(rule)) FROM sites
        WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, regexp_extract(rule, '/.*'))
    ) AS rule, (
        SELECT arg_max(pattern, (length(pattern), pattern)) FROM patterns
        WHERE regexp_matches(
            ' ' || lowered || ' ', replace(replace(regexp_escape(pattern), '\^', '[^a-z0-9]'), '\*', '.*'), 's'
        )
    ) AS pattern
    FROM parsed
)
SELECT page_id, host, path, rule, coalesce(sites.verdict, patterns.verdict, 'allow') AS verdict,
    CASE WHEN rule IS NULL THEN pattern END AS pattern
FROM fitted LEFT JOIN sites USING (rule) LEFT JOIN patterns USING (pattern)
"""
