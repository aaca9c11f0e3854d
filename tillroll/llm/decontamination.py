"""Detect benchmark contamination in training documents with a positional inverted index.

The index is partitioned by document. Each row of the index table is a segment holding the terms of a few megabytes of
text and their sorted positions. Frequent terms are therefore spread across all segments, and neither building nor
searching shuffles any postings. The index is persisted so that it can be reused for later benchmarks.

Words are maximal runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillroll.llm.arrays import (
    MEBIBYTE,
    EncodedWords,
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
    tokenize_words,
)
from tillroll.llm.rows import total_span_length, join_by_row_key, merge_spans, row_key
from tillroll.llm.tasks import map_batches
from tillroll.operators.frames import union_all
from tillroll.operators.joins import lookup_join
from tillroll.runtime.scratch import materialize, new_scratch_path

WINDOW_WORDS = 10

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEGMENT_SCHEMA = (
    "documents array<struct<doc_id: long, row_key: string, n_words: long>>, "
    "terms array<binary>, counts array<int>, positions binary"
)
_MATCH_SCHEMA = "doc_id long, row_key string, item_id string, start long, end long"
_CANDIDATES_PER_CHUNK = 200_000
# Each segment is a large row, so Parquet must check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * MEBIBYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


class PositionalIndex:
    """A positional inverted index of a corpus, stored as Parquet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        path: str | None = None,
        segment_bytes: int = 4 * MEBIBYTE,
    ) -> "PositionalIndex":
        """Index the ``text`` column and write the index to a new directory, by default in shared scratch storage."""
        path = path or new_scratch_path(docs_df.sparkSession, "postings")
        keyed_df = docs_df.select(
            col("doc_id").cast("long"), row_key().alias("row_key"), "text"
        )
        segments_df = map_batches(
            keyed_df,
            lambda batches: map(
                _build_segment, split_batches_by_bytes(batches, segment_bytes)
            ),
            _SEGMENT_SCHEMA,
        )
        segments_df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls(docs_df.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``row_key`` and ``n_words`` for every indexed row."""
        return self._segments.select(inline("documents"))

    def search(
        self,
        items_df: DataFrame,
        window: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = 8 * MEBIBYTE,
    ) -> DataFrame:
        """Return benchmark window matches as ``doc_id``, ``row_key``, ``item_id`` and the word range ``[start, end)``.

        A window is ``window`` consecutive words of an item's ``text``, or the whole item if it is shorter. It matches
        where its words appear in order with at most ``slop`` intervening words, so 0 requires an exact phrase match.
        Overlapping matches of the same item may be merged into one row. Items are broadcast in blocks of about
        ``block_bytes``, and each block requires one scan of the index.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and slop cannot be negative"
            )
        items_df = (
            items_df.select(col("item_id").cast("string"), "text")
            .dropna(subset="text")
            .distinct()
        )
        total_bytes = (
            items_df.agg(
                F.sum(octet_length(concat_ws(" ", "item_id", "text")))
            ).first()[0]
            or 1
        )
        num_blocks = math.ceil(total_bytes / block_bytes)
        match_dfs = []
        for block_id in range(num_blocks):
            block = items_df.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            ).toArrow()
            words = tokenize_words(block["text"].combine_chunks(), _SEPARATORS)
            broadcast_items = items_df.sparkSession.sparkContext.broadcast(
                (block["item_id"].combine_chunks(), *words)
            )
            match_dfs.append(
                materialize(
                    map_batches(
                        self._segments,
                        partial(_search_segments, broadcast_items, window, slop),
                        _MATCH_SCHEMA,
                    )
                )
            )
            broadcast_items.unpersist()
        return union_all(match_dfs)


def find_contamination(
    index: PositionalIndex,
    items_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``n_words``, matched word ranges (``spans``), ``n_hit`` and sorted ``item_ids`` for every indexed row.

    Null or empty documents and items have no words. Texts are searched in full regardless of length. Rows with a
    null or duplicate ``doc_id`` are each evaluated on their own text. ``item_ids`` is deduplicated; items with a null
    ID still match but are not listed. An empty benchmark yields no matches, and an empty index yields no rows.
    """
    matches_df = index.search(items_df, window, slop)
    item_ids_df = matches_df.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    contaminated_df = merge_spans(matches_df, "row_key").join(item_ids_df, "row_key")
    return (
        lookup_join(index.documents(), contaminated_df, ["row_key"], "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .select(
            "doc_id",
            "row_key",
            "n_words",
            "spans",
            total_span_length("spans").alias("n_hit"),
            "item_ids",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns. See ``find_contamination``."""
    return join_by_row_key(
        docs_df,
        PositionalIndex.build(docs_df).search(items_df, window, slop),
        "left_anti",
    )


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one index row from a batch. Positions are word offsets from the start of the batch, grouped by term."""
    words = tokenize_words(batch["text"], _SEPARATORS)
    postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    list_columns = {
        "documents": batch.drop_columns("text")
        .append_column("n_words", np.diff(words.offsets))
        .to_struct_array(),
        "terms": words.terms,
        "counts": pa.array(
            np.bincount(words.codes, minlength=len(words.terms)), pa.int32()
        ),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch({**row, "positions": [postings.astype("<u4").tobytes()]})


class _Postings(NamedTuple):
    """A segment's posting lists as one sorted array of ``term << 32 | position``, ending in a larger sentinel key."""

    keys: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions if none."""
        return self.keys.take(
            np.searchsorted(self.keys, (term_ids << 32) + min_positions), mode="clip"
        ) - (term_ids << 32)


def _search_segments(
    sent: Broadcast, window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = sent.value[0]
    item_words = EncodedWords(*sent.value[1:])
    item_lengths = np.diff(item_words.offsets)
    windows_per_item = np.maximum(
        item_lengths - window + 1, np.minimum(item_lengths, 1)
    )
    item_indices = np.repeat(np.arange(len(item_lengths)), windows_per_item)
    window_starts = concat_ranges(item_words.offsets[:-1], windows_per_item)
    window_lengths = np.minimum(item_lengths, window)[item_indices]

    for segment in (row for batch in batches for row in batch.to_struct_array()):
        counts = segment["counts"].values.to_numpy()
        keys = np.repeat(np.arange(len(counts)) << 32, counts) | np.frombuffer(
            segment["positions"].as_buffer(), "<u4"
        )
        postings = _Postings(
            np.append(keys, 1 << 62), counts, lengths_to_offsets(counts)
        )
        term_ids = (
            pc.index_in(item_words.terms, segment["terms"].values)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[item_words.codes]
        )
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        candidates = np.flatnonzero(
            missing_cumsum[window_starts + window_lengths]
            == missing_cumsum[window_starts]
        )
        for chunk in slices_by_weight(
            np.full(len(candidates), window), _CANDIDATES_PER_CHUNK
        ):
            window_ids = candidates[chunk]
            # Pad short windows by repeating the last word and its offset, which adds no match constraint.
            word_offsets = np.minimum(
                np.arange(window), window_lengths[window_ids, None] - 1
            )
            for matched_rows, starts, ends in _find_occurrences(
                postings,
                term_ids[window_starts[window_ids, None] + word_offsets],
                word_offsets,
                slop,
            ):
                yield _build_match_batch(
                    segment["documents"].values,
                    item_ids,
                    item_indices[window_ids[matched_rows]],
                    starts,
                    ends,
                )


def _find_occurrences(
    postings: _Postings, term_ids: np.ndarray, word_offsets: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, starts and ends of matches. Each input row holds one window's terms and word offsets."""
    rarest_first = np.argsort(postings.counts[term_ids], axis=1)
    sorted_terms = np.take_along_axis(term_ids, rarest_first, 1)
    sorted_offsets = np.take_along_axis(word_offsets, rarest_first, 1)
    seed_counts = postings.counts[sorted_terms[:, 0]]
    for chunk in slices_by_weight(seed_counts * (slop + 1), _CANDIDATES_PER_CHUNK):
        rows = np.repeat(np.arange(chunk.start, chunk.stop), seed_counts[chunk])
        positions = (
            postings.keys[
                concat_ranges(
                    postings.offsets[sorted_terms[chunk, 0]], seed_counts[chunk]
                )
            ]
            & 0xFFFFFFFF
        )
        starts = (
            (positions - sorted_offsets[rows, 0])[:, None] - np.arange(slop + 1)
        ).ravel()
        rows = np.repeat(rows, slop + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for rank in range(1, term_ids.shape[1]):
            expected_positions = starts + sorted_offsets[rows, rank]
            within_slop = (
                postings.next_position(sorted_terms[rows, rank], expected_positions)
                <= expected_positions + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # Words within the slop distance may still be out of order, so verify the remaining candidates left to right.
        last_positions = postings.next_position(term_ids[rows, 0], starts)
        is_match = last_positions == starts
        for column in range(1, term_ids.shape[1]):
            rows = rows[is_match]
            starts = starts[is_match]
            last_positions = last_positions[is_match]
            step = word_offsets[rows, column] - word_offsets[rows, column - 1]
            last_positions = postings.next_position(
                term_ids[rows, column], last_positions + step
            )
            is_match = last_positions <= starts + word_offsets[rows, column] + slop
        if is_match.any():
            yield rows[is_match], starts[is_match], last_positions[is_match] + 1


def _build_match_batch(
    documents: pa.StructArray,
    item_ids: pa.Array,
    item_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build match rows, dropping matches that cross a document boundary and merging overlaps for each item."""
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    within_doc = ends <= doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
    starts = np.sort((item_indices << 32 | starts)[within_doc])
    ends = np.sort((item_indices << 32 | ends)[within_doc])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= ends[:-1]
    item_indices = starts[is_span_start] >> 32
    starts = starts[is_span_start] & 0xFFFFFFFF
    ends = ends[np.roll(is_span_start, -1)] & 0xFFFFFFFF
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": documents.field("doc_id").take(doc_indices),
            "row_key": documents.field("row_key").take(doc_indices),
            "item_id": item_ids.take(item_indices),
            "start": starts - doc_offsets[doc_indices],
            "end": ends - doc_offsets[doc_indices],
        }
    )
