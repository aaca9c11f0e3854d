"""Word shingle sets, and a prefix filter that prunes most texts before the similarity join.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. Each shingle is represented by a 64-bit
hash of its words.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh3_64_intdigest

from tillroll.llm.arrays import (
    MEBIBYTE,
    binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    to_text_buffer,
    tokenize_words,
)
from tillroll.llm.tasks import map_batches

BATCH_BYTES = 4 * MEBIBYTE

_WHITE_SPACE = b" \t\n\v\f\r"
_TEXT_BYTES_PER_BUCKET = 24 * MEBIBYTE
_MULTIPLE_OWNERS = 0
# Packed 32-bit shingles or counts, the 64-bit id of the text that owns each value, and metadata for some texts.
_PACKET_SCHEMA = (
    "bucket int, values binary, owners binary, "
    "texts array<struct<digest: binary, owner: long, n_shingles: long, n_claimed: long>>"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on uint64 values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingles, and the per-text offsets into it.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = tokenize_words(texts, _WHITE_SPACE)
    terms = np.fromiter(
        map(xxh3_64_intdigest, words.terms.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words.terms),
    )
    word_counts = np.diff(words.offsets)
    # Zero-pad each text to complete short shingles and keep shingles from crossing text boundaries.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = terms[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[i : i + len(hashes)]

    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_idx = run_starts(
        shingles, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def apply_prefix_filter(
    texts: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``n_shingles`` and ``may_link`` (whether the text is a join candidate) for each distinct ``digest``.

    This is a prefix filter whose ordering puts shingles unique to one text first: a prefix made up only of unique
    shingles cannot overlap another text's. The sampled fraction of the hash range is twice the prefix fraction, enough
    to prune texts that are mostly unique. Shingles are shuffled as 32-bit values in packed rows, once per batch
    regardless of frequency. Sampling and hash collisions can only make a text look less unique, so there are no false
    negatives.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(
        shuffle_partitions // 2, math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), 1
    )
    max_hash = np.uint64(min(2 * (1 - threshold), 1) * (2**64 - 1) // 1)
    shingle_stats = (
        texts.select("digest", xxhash64("digest").alias("owner"), "text")
        .transform(
            map_batches,
            partial(_emit_shingle_packets, width, max_hash, buckets),
            _PACKET_SCHEMA,
        )
        .repartitionById(buckets, col("bucket"))
        .transform(
            map_batches, partial(_count_shared_shingles, buckets), _PACKET_SCHEMA
        )
        .repartitionById(buckets, col("bucket"))
        .transform(
            map_batches,
            _count_unique_shingles,
            "digest binary, n_shingles long, n_unique long",
        )
    )
    n_shingles = col("n_shingles")
    can_meet_threshold = (
        n_shingles - col("n_unique")
    ) * threshold.denominator >= n_shingles * threshold.numerator
    return shingle_stats.select(
        "digest", n_shingles, ((n_shingles > 0) & can_meet_threshold).alias("may_link")
    )


def _emit_shingle_packets(
    width: int, highest: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each batch's sampled shingles by bucket, with an owner id for those unique to one text in the batch."""
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        batch = batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
        shingles, offsets = shingle_sets(batch["text"], width)
        row_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        shingles, row_idx = shingles[shingles <= highest], row_idx[shingles <= highest]
        shingles = (shingles >> 32) % buckets << 32 | shingles & 0xFFFFFFFF

        order = np.argsort(shingles)
        starts = run_starts(shingles[order])
        row_idx = np.where(
            np.diff(starts, append=len(order)) == 1, row_idx[order[starts]], len(batch)
        )
        shingles = shingles[order[starts]]
        owners = np.append(batch["owner"].to_numpy(), _MULTIPLE_OWNERS)
        texts = batch.drop_columns("text").append_column("n_shingles", np.diff(offsets))
        texts = texts.append_column(
            "n_claimed", np.bincount(row_idx, minlength=len(owners))[:-1]
        )

        bucket_ids = (shingles >> 32).astype(np.int64)
        # Sort by text within each packet so the owner ids compress well.
        order = np.argsort(bucket_ids << 32 | row_idx)
        yield _build_packets(
            buckets,
            bucket_ids[order],
            shingles[order],
            owners[row_idx[order]],
            texts.to_struct_array(),
        )


def _build_packets(
    buckets: int,
    bucket_ids: np.ndarray,
    values: np.ndarray,
    owners: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    """Build one row per bucket that has values or text metadata. Values must already be sorted by bucket id."""
    text_buckets = texts.field("owner").to_numpy() % buckets
    order = np.argsort(text_buckets)
    used = np.union1d(bucket_ids[run_starts(bucket_ids)], text_buckets)
    bounds, text_bounds = (
        np.searchsorted(ids, np.append(used, buckets))
        for ids in (bucket_ids, text_buckets[order])
    )
    return pa.record_batch(
        {
            "bucket": used.astype(np.int32),
            "values": binary_array(values.astype("<u4"), 4 * bounds),
            "owners": binary_array(owners.astype("<i8"), 8 * bounds),
            "texts": pa.ListArray.from_arrays(text_bounds, texts.take(order)),
        }
    )


def _unpack_packets(
    packets: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    batch = pa.concat_batches(packets)
    values = to_text_buffer(batch["values"]).data
    owners = to_text_buffer(batch["owners"]).data
    return values.view("<u4"), owners.view("<i8"), batch["texts"].flatten()


def _count_shared_shingles(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count, per owner, the batch-unique shingles in this bucket that also occur in another text."""
    if not (packets := list(batches)):
        return
    shingles, owners, texts = _unpack_packets(packets)
    encoded = pa.array(owners).dictionary_encode()
    pairs = np.sort(shingles.astype(np.int64) << 31 | encoded.indices.to_numpy())
    pairs = pairs[run_starts(pairs)]
    n_owners = np.diff(run_starts(pairs >> 31), append=len(pairs))
    counts = np.bincount(
        pairs[np.repeat(n_owners > 1, n_owners)] & 0x7FFFFFFF,
        minlength=len(encoded.dictionary),
    )
    owners = encoded.dictionary.to_numpy()[counts > 0]
    counts = counts[counts > 0]
    order = np.argsort(owners % buckets)
    yield _build_packets(
        buckets, owners[order] % buckets, counts[order], owners[order], texts
    )


def _count_unique_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a lower bound on the number of shingles unique to each text in a bucket."""
    if not (packets := list(batches)):
        return
    counts, owners, texts = _unpack_packets(packets)
    grouped = pa.Table.from_struct_array(texts).group_by(
        ["digest", "owner", "n_shingles"], use_threads=False
    )
    texts = grouped.aggregate([("n_claimed", "max")])
    _, codes = np.unique(
        np.append(texts["owner"].to_numpy(), owners), return_inverse=True
    )
    text_codes, count_codes = np.split(codes, [len(texts)])
    n_unique = (
        texts["n_claimed_max"].to_numpy()
        - np.bincount(count_codes, counts, len(codes)).astype(np.int64)[text_codes]
    )
    # If two texts' owner ids collide, the counts are unreliable for both, so fall back to zero.
    n_unique[np.bincount(text_codes)[text_codes] > 1] = 0
    yield from texts.select(["digest", "n_shingles"]).append_column(
        "n_unique", [n_unique]
    ).to_batches()
