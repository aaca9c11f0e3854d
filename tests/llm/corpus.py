"""Small synthetic corpora and pure Python reference implementations for the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "digest",
        "spans",
        "prediction",
        "count",
        "node",
        "rank",
        "words",
        "token",
        "start",
        "end",
        "key",
    ),
    *(
        "shard",
        "slot",
        "score",
        "n_words",
        "n_bytes",
        "length",
        "offset",
        "host",
        "rule",
        "component_id",
        "before",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! ...",
    "one",
    "Ünï CÖDE 漢字 🙂 K\u212a İ",
    "nul\x00in\x0bside",
    "a\u00a0b  c\r\nd",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha vo pli dan er"
) -> str:
    """Generate a text of ``n_words`` random words, each with one to four syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new words."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Assign ids to ``texts`` and the edge-case texts, then append a duplicate row, null-id rows and a reused id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (None, texts[1]),
        (None, None),
        (1, "the same id has another text"),
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' column names."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def expected_component_ids(
    ids: Sequence[int | None], links: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component, given ``links`` as pairs of row indices."""
    components = [{row_index} for row_index in range(len(ids))]
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row_index in merged:
                components[row_index] = merged
    return [
        min(
            (ids[row_index] for row_index in component if ids[row_index] is not None),
            default=None,
        )
        for component in components
    ]


def consecutive_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return a half-open ``(start, end)`` range for each run of consecutive positions."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(set(positions))), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte ranges covered by ``length``-byte substrings that occur more than once in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_text = [
        [encoded[start : start + length] for start in range(len(encoded) - length + 1)]
        for encoded in encoded_texts
    ]
    window_counts = Counter(window for windows in windows_by_text for window in windows)
    result = []
    for windows in windows_by_text:
        spans: list[tuple[int, int]] = []
        for start in (
            start for start, window in enumerate(windows) if window_counts[window] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + length,
                )
            )
        result.append(spans)
    return result


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``actual`` contains exactly the expected rows, including nested values, ignoring row order."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    assert Counter(map(to_hashable, actual.collect())) == Counter(
        map(to_hashable, expected)
    )
