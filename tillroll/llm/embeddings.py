"""Near-duplicate vector detection using multi-pass sorted-neighbourhood search over random-projection LSH.

Each pass hashes a vector to the signs of its random projections and sorts by that hash, which places similar vectors
close together. Each vector is compared with the next ``window`` vectors. If more than that share a hash prefix, as in
a dense cluster, the rest of that bucket is compared too, tile by tile. The links from all passes are unioned.

Candidate pairs are prefiltered by the Hamming distance between short, independent sign sketches. Only vectors that pass
are sent to a tile for exact cosine verification, so a vector without a near duplicate is not shuffled once per pass.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.llm.arrays import binary_array, to_text_buffer
from tillroll.llm.components import connected_components
from tillroll.llm.rows import digest
from tillroll.operators.joins import lookup_join
from tillroll.operators.windows import sliced_window, sum_before
from tillroll.runtime.scratch import materialize, write_and_reload

COSINE_THRESHOLD = 0.95
SKETCH_BITS = 256

_HASH_BITS = 62
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_MISS_FRACTION = 0.001
# Maximum vectors per block. A task compares one pair of blocks (a tile) at a time.
_BLOCK_SIZE = 256
_TILE_KEYS = ["pass", "dimension", "earlier_block", "later_block"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    window: int = 32,
    recall: float = 0.97,
    seed: int = 0,
    whole_ties: bool = True,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Every link has a cosine similarity of at least ``threshold``, in double precision. The number of passes is derived
    from the vector count, so that a pair exactly at the threshold is found with probability ``recall`` and more similar
    pairs almost surely. Exact duplicates are compared as one vector. Counting the links in a cluster of distinct vectors
    is quadratic in its size; without ``whole_ties`` it is linear, and ``n_links`` only counts links within the windows.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, is never linked. Neither are
    vectors of different dimensions. Rows with a null or duplicate ``vec_id`` are matched on their own vector, repeated
    rows count as exact duplicates, and a component with only null ids has a null ``component_id``. Empty input returns
    no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "Expected a threshold in (0, 1], a recall in (0, 1) and a window of at least 1"
        )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    keyed_vectors = vectors.select(
        "vec_id",
        when(is_valid, digest(col("embedding").cast("string"))).alias("key"),
        "embedding",
    )
    distinct_vectors = materialize(
        keyed_vectors.dropna(subset="key")
        .groupBy("key", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    sketch_miss_rate = (1 - recall) * _SKETCH_MISS_FRACTION
    prefix_bits, passes = plan_passes(
        distinct_vectors.count(), threshold, window, recall + sketch_miss_rate
    )
    rank_ranges = write_and_reload(
        _places(
            distinct_vectors, passes, prefix_bits if whole_ties else None, window, seed
        ),
        "places",
    )
    links = write_and_reload(
        _find_candidates(
            distinct_vectors,
            rank_ranges,
            max_hamming_distance(threshold, sketch_miss_rate),
            seed,
        )
        .join(
            rank_ranges.select(
                "node",
                col("places.rank").alias("ranks"),
                col("places.last").alias("lasts"),
            ),
            "node",
        )
        .join(distinct_vectors.select("node", "copies", "embedding"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _compare_tile_vectors(tile, threshold),
            "a long, b long, partners long",
        ),
        "vector-links",
    )

    linked_nodes = materialize(
        distinct_vectors.drop("embedding")
        .join(
            links.groupBy(col("a").alias("node")).agg(
                F.sum("partners").alias("partners")
            ),
            "node",
            "left",
        )
        .join(connected_components(links), "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
        .filter(col("n_links") > 0)
        .select("key", "first_id", "n_links", coalesce("root", "node").alias("root"))
    )
    labelled_nodes = lookup_join(
        linked_nodes,
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        keyed_vectors.drop("embedding"),
        labelled_nodes.select("key", "n_links", "component_id"),
        ["key"],
        "left",
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def plan_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> tuple[int, int]:
    """Return the hash prefix length giving buckets of about ``window`` vectors, and the passes needed for ``recall``."""
    prefix_bits = math.ceil(math.log2(max(num_vectors / window, 1)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return prefix_bits, (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(SKETCH_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SKETCH_BITS - n)
        for n in range(SKETCH_BITS)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(pmf))


def _places(
    distinct_vectors: DataFrame,
    passes: int,
    prefix_bits: int | None,
    window: int,
    seed: int,
) -> DataFrame:
    """Return each ``node`` with ``places``: its rank and the rank range of its neighbours in every pass.

    Only hashes are sorted. The ranks let a tile determine whether an earlier pass has already compared a pair.
    """
    hashes = distinct_vectors.select("node", "key", "embedding").mapInArrow(
        partial(_hash_embeddings, passes, seed),
        "node long, key binary, pass long, dimension long, hash long",
    )
    ranked = sliced_window(
        write_and_reload(hashes, "hashes"),
        ["pass", "dimension"],
        ["hash", "key"],
        rank=sum_before(lit(1)),
    )
    first_rank = greatest(col("rank") - window, lit(0))
    last_rank = col("rank") + window
    if prefix_bits is not None:
        bucket_keys = ["pass", "dimension", "leading"]
        ranked = ranked.withColumn(
            "leading", shiftright("hash", _HASH_BITS - prefix_bits)
        )
        bucket_bounds = ranked.groupBy(*bucket_keys).agg(
            F.min("rank").alias("from"), F.max("rank").alias("to")
        )
        ranked = lookup_join(ranked, bucket_bounds, bucket_keys)
        first_rank = least(first_rank, "from")
        last_rank = greatest(last_rank, "to")
    rank_range = struct(
        "pass", "rank", first_rank.alias("first"), last_rank.alias("last")
    )
    return ranked.groupBy("node").agg(
        sort_array(collect_list(rank_range)).alias("places")
    )


def _find_candidates(
    distinct_vectors: DataFrame, rank_ranges: DataFrame, max_distance: int, seed: int
) -> DataFrame:
    """Return each ``node`` once per pass and block pair in which a neighbour's sketch is within ``max_distance`` bits."""

    @arrow_udf("binary")
    def compute_sketch(embeddings: pa.Array) -> pa.Array:
        return _compute_sketches(embeddings, seed)

    own_block = expr(f"rank div {_BLOCK_SIZE}")
    neighbour_blocks = expr(
        f"sequence(first div {_BLOCK_SIZE}, last div {_BLOCK_SIZE})"
    )
    return (
        distinct_vectors.select(
            "node",
            size("embedding").alias("dimension"),
            compute_sketch("embedding").alias("sketch"),
        )
        .join(rank_ranges, "node")
        .select("*", inline("places"))
        .withColumn("block", explode(neighbour_blocks))
        .withColumns(
            {
                "earlier_block": least(own_block, "block"),
                "later_block": greatest(own_block, "block"),
            }
        )
        .select(*_TILE_KEYS, "node", "rank", "last", "sketch")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _filter_tile_by_sketch(tile, max_distance),
            "pass long, dimension int, earlier_block long, later_block long, node long",
        )
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, which preserves cosines and keeps squares in range."""
    matrix = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_embeddings(
    passes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            rows = batch.filter(dimensions == dimension)
            matrix = _rescale_embeddings(rows["embedding"])
            rng = np.random.default_rng([seed, dimension])
            for pass_index in range(passes):
                signs = matrix @ rng.standard_normal((dimension, _HASH_BITS)) > 0
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "key": rows["key"],
                        "pass": np.full(len(rows), pass_index),
                        "dimension": np.full(len(rows), dimension),
                        "hash": signs @ (1 << np.arange(_HASH_BITS)),
                    }
                )


def _compute_sketches(embeddings: pa.Array, seed: int) -> pa.Array:
    """Pack the signs of each vector's random projections into bytes, using directions independent of every pass."""
    dimensions = embeddings.value_lengths().to_numpy()
    signs = np.empty((len(embeddings), SKETCH_BITS), bool)
    for dimension in np.unique(dimensions).tolist():
        mask = dimensions == dimension
        rng = np.random.default_rng([seed, dimension, SKETCH_BITS])
        signs[mask] = (
            _rescale_embeddings(embeddings.filter(mask))
            @ rng.standard_normal((dimension, SKETCH_BITS))
            > 0
        )
    return binary_array(
        np.packbits(signs), np.arange(len(signs) + 1) * SKETCH_BITS // 8
    )


def _filter_tile_by_sketch(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return the tile's nodes whose sketch is within Hamming distance ``max_distance`` of a neighbour's."""
    ranks = tile["rank"].to_numpy()
    last_ranks = tile["last"].to_numpy()
    sketch_words = (
        to_text_buffer(tile["sketch"].combine_chunks())
        .data.view(np.uint64)
        .reshape(len(tile), -1)
        .T
    )
    rows, columns = (
        np.flatnonzero(ranks // _BLOCK_SIZE == tile[name][0].as_py())
        for name in _TILE_KEYS[-2:]
    )
    is_candidate = (
        np.bitwise_count(
            sketch_words[:, rows, None] ^ sketch_words[:, None, columns]
        ).sum(axis=0, dtype=np.uint16)
        <= max_distance
    )
    is_candidate &= (ranks[rows, None] < ranks[columns]) & (
        ranks[columns] <= last_ranks[rows, None]
    )
    return tile.select([*_TILE_KEYS, "node"]).take(
        np.union1d(rows[is_candidate.any(axis=1)], columns[is_candidate.any(axis=0)])
    )


def _compare_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each vector ``a`` with new links in the tile, its linked row count and its local component root ``b``."""
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    pass_index, earlier_block, later_block = (
        tile[name][0].as_py() for name in ("pass", "earlier_block", "later_block")
    )
    matrix = _rescale_embeddings(tile["embedding"])
    ranks = _to_matrix(tile["ranks"]).T
    last_ranks = _to_matrix(tile["lasts"]).T
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    rows, columns = (
        np.flatnonzero(ranks[pass_index] // _BLOCK_SIZE == block)
        for block in (earlier_block, later_block)
    )
    a, b = np.nonzero(
        matrix[rows]
        @ matrix[columns].T
        / np.sqrt(squared_norms[rows, None] * squared_norms[columns])
        >= threshold
    )
    a, b = rows[a], columns[b]

    is_new = (ranks[pass_index, a] < ranks[pass_index, b]) & (
        ranks[pass_index, b] <= last_ranks[pass_index, a]
    )
    for prior_ranks, prior_last_ranks in zip(
        ranks[:pass_index], last_ranks[:pass_index], strict=True
    ):
        a, b = a[is_new], b[is_new]
        is_new = (prior_ranks[b] > prior_last_ranks[a]) | (
            prior_ranks[a] > prior_last_ranks[b]
        )
    a, b = np.append(a[is_new], b[is_new]), np.append(b[is_new], a[is_new])

    roots = np.arange(len(tile))
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        roots = roots[roots]
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, a, tile["copies"].to_numpy()[b])
    return pa.table(
        {"a": tile["node"], "b": tile["node"].take(roots), "partners": link_counts}
    ).filter(link_counts > 0)
