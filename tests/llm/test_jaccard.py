import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    assert_same_rows,
    replace_random_words,
    generate_text,
    shingles,
    expected_component_ids,
    table,
    with_edge_case_rows,
)
from tests.support import make_df, collect_sorted
from tillroll.llm import jaccard
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard import drop_near_duplicates, jaccard_join

BASE = generate_text(1, 150)
COMMON = generate_text(2, 40)


def make_near_duplicate_rows():
    edit_chain = [generate_text(3, 120)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    return with_edge_case_rows(
        [
            *[replace_random_words(BASE, seed, 1 + seed % 7) for seed in range(90)],
            *edit_chain,
            *[f"{COMMON} {generate_text(100 + seed, seed % 14)}" for seed in range(50)],
            *[
                generate_text(200 + seed, 5 + seed % 9, "a").replace("aaa", "b")
                for seed in range(60)
            ],
            *[
                "a b c d e f g",
                "a b c d e f g h",
                "A  b\tC d e f G",
                "q r s t u v",
                "q r s t u v w",
            ],
            *["ONE", "one two", "two one", "é", "É"],
            generate_text(4, 20_000),
            replace_random_words(generate_text(4, 20_000), 0, 100),
        ]
    )


def brute_force_links(rows, percent=75):
    shingle_sets = [shingles(text) for _, text in rows]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * (overlap := len(x & y)) >= percent * (len(x) + len(y) - overlap)
    ]


@pytest.mark.parametrize("part_sets", [256, 6])
def test_components_match_brute_force_on_edge_cases(spark, monkeypatch, part_sets):
    monkeypatch.setattr(jaccard, "_PART_SETS", part_sets)
    rows = make_near_duplicate_rows()
    components = expected_component_ids(
        [doc_id for doc_id, _ in rows], brute_force_links(rows)
    )
    expected = [
        (doc_id, len(shingles(text)), component_id)
        for (doc_id, text), component_id in zip(rows, components, strict=True)
    ]
    assert_same_rows(
        jaccard_join(table(spark, rows)).members.select(
            "doc_id", "n_shingles", "component_id"
        ),
        expected,
    )


def test_every_link_option_finds_all_similar_pairs(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(jaccard, "_PART_SETS", 20)
    rows = make_near_duplicate_rows()
    links = brute_force_links(rows, 60)
    expected = [
        (doc_id, sum(row_index in link for link in links))
        for row_index, (doc_id, _) in enumerate(rows)
    ]
    result = jaccard_join(table(spark, rows), 0.6, every_link=True)
    assert_same_rows(result.link_counts().select("doc_id", "n_links"), expected)


def test_large_cluster_avoids_quadratic_link_count(spark):
    result = jaccard_join(
        table(
            spark, [(seed, replace_random_words(BASE, seed, 1)) for seed in range(1200)]
        )
    )
    assert collect_sorted(result.members.select("component_id").distinct()) == [(0,)]
    assert result.links.count() < 5 * 1200


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (5, BASE),
        (2, replace_random_words(BASE, 1, 1)),
        (2, replace_random_words(BASE, 1, 1)),
        (None, BASE),
        (5, COMMON),
        (7, None),
        (8, ""),
    ]
    docs = table(spark, [*rows, (8, ""), (None, "no id")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        rows[1],
        (5, COMMON),
        (7, None),
        (8, ""),
        (8, ""),
        (None, "no id"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).members.count() == 0


def test_connected_components_on_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(100), 100)
    links = [
        *zip(chain, chain[1:], strict=False),
        *[(150, leaf) for leaf in range(100, 140)],
        (160, 160),
        (161, 162),
    ]
    roots = enumerate(expected_component_ids(range(163), links))
    result = connected_components(make_df(spark, links * 2, "a long, b long"))
    assert collect_sorted(result) == [
        (node, root) for node, root in roots if node != root
    ]
