import math

import numpy as np

from tests.llm.corpus import assert_same_rows, expected_component_ids, table
from tests.support import collect_sorted
from tillroll.llm.embeddings import (
    SKETCH_BITS,
    max_hamming_distance,
    find_near_duplicate_vectors,
    plan_passes,
)

SCHEMA = "vec_id long, embedding array<float>"


def make_vector_at_cosine(rng, vector, cosine):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_recall_against_brute_force_with_borderline_pairs_and_dense_cluster(
    spark, either_plan
):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((700, 32))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    borderline_vectors = [
        make_vector_at_cosine(rng, base, rng.uniform(0.945, 0.96))
        for base in base_vectors[1:]
    ]
    vectors = np.float32(
        [
            *base_vectors,
            *borderline_vectors,
            *[
                3 * make_vector_at_cosine(rng, base_vectors[0], 0.98)
                for _ in range(700)
            ],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )

    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    ids, n_links, components, is_kept = np.array(collect_sorted(result)).T
    expected_n_links = adjacency.sum(axis=1)
    expected_components = np.array(
        expected_component_ids(
            range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
        )
    )
    assert (n_links <= expected_n_links).all() and (
        expected_components[components] == expected_components
    ).all()
    assert n_links[1:1399].sum() >= 0.95 * expected_n_links[1:1399].sum()
    assert n_links[1399:].sum() >= 0.95 * expected_n_links[1399:].sum()
    assert (components[1399:] == 0).all() and (is_kept == (ids == components)).all()


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1.0]),
        (21, [1e-40, 0.0]),
        (20, [-1.0, 0.0]),
    ]
    unmatched_rows = [(22, [1.0, 0.0, 0.0]), (None, [0.0, 1.0]), (23, [1.0] * 20_000)]
    assert_same_rows(
        find_near_duplicate_vectors(
            table(spark, [*enumerate(invalid_vectors), *rows, *unmatched_rows], SCHEMA)
        ),
        [
            *[
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), 20, 22, 23, None]
            ],
            *[
                (20, 3, 20, True),
                (20, 3, 20, True),
                (None, 3, 20, False),
                (21, 3, 20, False),
            ],
        ],
    )


def test_bounded_windows_alone_still_connect_a_cluster(spark):
    rows = [(vec_id, [1.0, vec_id / 10_000]) for vec_id in range(600)]
    result = collect_sorted(
        find_near_duplicate_vectors(
            table(spark, rows, SCHEMA), window=4, whole_ties=False
        )
    )
    n_passes = plan_passes(600, 0.95, 4, 0.97)[1]
    assert all(
        component == 0 and n_links <= 8 * n_passes
        for _, n_links, component, _ in result
    )


def test_sketch_filter_accepts_borderline_pairs_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(2)
    max_distance = max_hamming_distance(0.95, 1e-3)

    def estimate_pass_rate(cosine):
        hyperplanes = rng.standard_normal((10_000, SKETCH_BITS, 2))
        differing_bits = (hyperplanes[..., 0] > 0) != (
            hyperplanes @ [cosine, math.sqrt(1 - cosine**2)] > 0
        )
        return (differing_bits.sum(axis=1) <= max_distance).mean()

    assert estimate_pass_rate(0.95) >= 0.997 and estimate_pass_rate(0.7) <= 0.01
    assert max_hamming_distance(1, 1e-3) == 0


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).count() == 0
