import pytest

from tests.llm.corpus import (
    alphanumeric_words,
    assert_same_rows,
    generate_text,
    consecutive_ranges,
    table,
    with_edge_case_rows,
)
from tests.support import collect_sorted
from tillroll.llm.decontamination import (
    PositionalIndex,
    find_contamination,
    drop_contaminated,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = generate_text(1, 30)


def brute_force_contamination(text, items, window, slop):
    """Return word count, hit ranges, hit word count and matched item ids by trying every window at every position."""
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        for window_start in range(
            max(len(item_words) - window + 1, min(len(item_words), 1))
        ):
            phrase = item_words[window_start : window_start + window]
            for start in (
                start for start, word in enumerate(words) if word == phrase[0]
            ):
                candidates = iter(
                    enumerate(words[start : start + len(phrase) + slop], start)
                )
                positions = [
                    next(
                        (position for position, word in candidates if word == term),
                        None,
                    )
                    for term in phrase
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        consecutive_ranges(hit_positions),
        len(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def test_exact_windows_match_brute_force_on_edge_cases(spark):
    words = QUESTION.split()
    rows = with_edge_case_rows(
        [
            f"{generate_text(2, 40)} {QUESTION.upper()} {generate_text(3, 5)}",
            ", ".join(words[5:15]),
            " ".join(words[:9]),
            " ".join(words[9:18]),
            f"{generate_text(4, 60_000)} {' '.join(words[-12:])}",
            "so Short-ITEM here, short item",
            "la " * 30,
        ]
    )
    items = [
        (2, QUESTION),
        (10, QUESTION),
        (10, "short item"),
        (None, "one"),
        (4, None),
        (5, "?"),
        (6, "la " * 12),
    ]
    index = PositionalIndex.build(table(spark, rows).coalesce(1), segment_bytes=2000)
    result = find_contamination(
        index, table(spark, [*items, items[0]], ITEM_SCHEMA)
    ).drop("row_key")
    assert_same_rows(
        result,
        [
            (doc_id, *brute_force_contamination(text, items, 10, 0))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_proximity_search_matches_brute_force_on_high_frequency_terms(spark, slop):
    def generate_single_letter_words(seed, n_words):
        return " ".join(
            generate_text(seed, n_words, "a b c d e f").replace(" ", "")[:n_words]
        )

    rows = [(n, generate_single_letter_words(n, 3 + n % 40)) for n in range(120)]
    items = [(n, generate_single_letter_words(500 + n, 2 + n)) for n in range(2, 9)]
    result = find_contamination(
        PositionalIndex.build(table(spark, rows)),
        table(spark, items, ITEM_SCHEMA),
        5,
        slop,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5, slop))
        for doc_id, text in rows
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(result.drop("row_key"), expected)


def test_searches_persisted_index_in_blocks(spark, tmp_path):
    path = str(tmp_path / "index")
    PositionalIndex.build(
        table(spark, [(n, f"so {generate_text(n, 12)}") for n in range(6)]), path
    )
    items = table(spark, [(n, generate_text(n, 12)) for n in range(4)], ITEM_SCHEMA)
    matches = PositionalIndex(spark, path).search(items, block_bytes=150)
    assert collect_sorted(matches, "doc_id", "item_id", "start", "end") == [
        (n, str(n), 1, 13) for n in range(4)
    ]


def test_only_contaminated_rows_are_dropped(spark, large_data_plans):
    docs = table(
        spark,
        [(1, QUESTION), (1, "clean"), (None, QUESTION), (None, None), (2, ""), (2, "")],
    )
    clean_df = drop_contaminated(docs, table(spark, [(1, QUESTION)], ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, ""),
        (2, ""),
        (None, None),
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            PositionalIndex.build(table(spark, [])),
            table(spark, [(1, "a")], ITEM_SCHEMA),
        ).count()
        == 0
    )
    index = PositionalIndex.build(table(spark, [(1, "a b"), (2, None)]))
    assert collect_sorted(
        find_contamination(index, table(spark, [], ITEM_SCHEMA)), "n_words", "n_hit"
    ) == [(0, 0), (2, 0)]
