"""Exact substring deduplication: remove long repeated passages using suffix arrays over many small collections.

Texts are split into fragments such that all occurrences of a minimum-length substring share an anchor (``anchors``).
A fragment with a unique anchor cannot contain a repeat. The rest are repartitioned by anchor, and each task sorts the
suffixes of its fragments column by column (``bwt``). Matching compares bytes; hashes only determine partitioning.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm import bwt
from tillroll.llm.anchors import FRAGMENT_SCHEMA, compute_fragments
from tillroll.llm.arrays import (
    MEBIBYTE,
    split_batches_by_bytes,
    slices_by_weight,
    to_text_buffer,
    rebatch_by_group,
)
from tillroll.llm.rows import (
    total_span_length,
    digest,
    merge_spans,
    row_key,
    unused_column_name,
)
from tillroll.llm.tasks import map_batches
from tillroll.operators.frames import named_struct, union_all
from tillroll.operators.joins import Lookup, lookup_join
from tillroll.runtime import files
from tillroll.runtime.scratch import new_scratch_path, write_and_reload

MIN_REPEAT_BYTES = 400
GROUP_LIMIT = 8192

_BATCH_BYTES = 4 * MEBIBYTE
_COLLECTION_BYTES = 4 * MEBIBYTE


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    group_limit: int = GROUP_LIMIT,
    with_text: bool = False,
) -> DataFrame:
    """Remove repeated substrings from each document.

    Returns ``doc_id``, ``n_bytes`` (UTF-8 size), ``spans`` (removed byte ranges) and ``kept`` (remaining bytes).

    A substring of ``length`` bytes is repeated if it also starts at another position in any text, including overlapping
    positions in the same text. Repeats are detected on the original input, and every occurrence is removed. A
    collection holds at most ``group_limit`` fragments per anchor; the windows of hot anchors above that limit are
    counted with a distributed aggregation instead, with the same result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Long texts are never truncated. Null
    and duplicate ids are allowed; a duplicate row counts as another occurrence of its text. Empty input returns no rows.

    ``kept`` may not be valid UTF-8. ``with_text`` also returns it as ``text``, dropping partially removed characters.
    """
    rows = _with_spans(docs.select("doc_id", "text"), "spans", length, group_limit)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    text_cols = [_text_outside_spans("spans").alias("text")] if with_text else []
    return rows.select(
        "doc_id",
        n_bytes,
        "spans",
        _parts_outside_spans("spans", bytes).alias("kept"),
        *text_cols,
    )


def drop_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving all other columns. See ``remove_repeats``.

    Characters split by a span boundary are removed entirely, and rows whose text is fully repeated are dropped. Texts
    without repeats are unchanged, including null and empty ones.
    """
    spans = unused_column_name(docs, "spans")
    rows = _with_spans(docs, spans, length, GROUP_LIMIT)
    no_spans = F.size(spans) == 0
    retained = rows.filter(no_spans | (total_span_length(spans) < octet_length("text")))
    return retained.withColumn(
        "text", when(no_spans, col("text")).otherwise(_text_outside_spans(spans))
    ).drop(spans)


def _with_spans(
    docs: DataFrame, output_col: str, length: int, group_limit: int
) -> DataFrame:
    """Add ``output_col``, a sorted array of the maximal byte ranges covered by repeats.

    Texts are joined first to their fragment boundaries and then to their spans. Both joins use the same rows and join
    key in one plan, so Spark shuffles the texts only once. A row with more than ``group_limit`` copies would skew those
    joins. Its span is already known, so it bypasses them and only one copy of its text is fragmented, at the cost of
    a second shuffle of the other texts.
    """
    if not 1 <= length <= bwt.MAX_WIDTH // 2:
        raise ValueError(
            f"The length of a repeat must be from 1 to {bwt.MAX_WIDTH // 2} bytes"
        )
    aliases = [
        "text" if column == "text" else f"carried_{i}"
        for i, column in enumerate(docs.columns)
    ]
    rows = docs.select("*", row_key()).toDF(*aliases, "row_key")
    texts = rows.select(
        "row_key", digest().alias("digest"), octet_length("text").alias("end"), "text"
    )
    index_schema = (
        f"row_key string, digest binary, end int, cuts array<{FRAGMENT_SCHEMA}>"
    )
    index = write_and_reload(
        map_batches(texts, partial(_index_fragments, length), index_schema), "fragments"
    )

    def join_spans(targets: DataFrame, sources: DataFrame) -> DataFrame:
        spans = merge_spans(
            _find_repeated_spans(sources, index, length, group_limit), "row_key"
        )
        return targets.join(spans, "row_key", "left")

    hot_keys = Lookup(
        index.groupBy("row_key")
        .count()
        .filter(col("count") > group_limit)
        .drop("count"),
        ["row_key"],
    )
    if hot_keys.table.isEmpty():
        annotated = join_spans(rows, rows)
    else:
        hot_rows = hot_keys.filter(rows)
        other_rows = hot_keys.exclude(rows)
        size = octet_length("text").cast("long")
        sources = other_rows.select("row_key", "text").union(
            hot_rows.select("row_key", "text").distinct()
        )
        full_span = when(
            size >= length, array(named_struct(start=lit(0).cast("long"), end=size))
        )
        annotated = join_spans(other_rows, sources).unionByName(
            hot_rows.withColumn("spans", full_span)
        )
    return annotated.select(*aliases, coalesce("spans", array())).toDF(
        *docs.columns, output_col
    )


def _find_repeated_spans(
    rows: DataFrame, index: DataFrame, length: int, group_limit: int
) -> DataFrame:
    """Return the repeated byte ranges for each ``row_key``. Ranges may overlap."""
    bounds = index.select("row_key", "digest", inline("cuts"))
    # Exact duplicates share anchor positions. They are removed in full; one is fragmented if another text needs it.
    position_hash = xxhash64("digest", "start")
    anchor_stats = bounds.groupBy("anchor").agg(
        (F.min(position_hash) != F.max(position_hash)).alias("shared"),
        (count("*") > group_limit).alias("crowded"),
    )
    shared_anchors = Lookup(anchor_stats.filter("shared").drop("shared"), ["anchor"])
    text_bounds = collect_set(
        struct("anchor", "crowded", "start", "lead", "size")
    ).alias("cuts")
    candidates = (
        shared_anchors.join(bounds)
        .groupBy("digest")
        .agg(F.min("row_key").alias("row_key"), text_bounds)
    )
    fragments = map_batches(
        rows.join(candidates.drop("digest"), "row_key"),
        _extract_fragments,
        "anchor long, crowded boolean, start int, lead int, size int, row_key string, bytes binary",
    )

    folder = files.to_uri(rows.sparkSession, new_scratch_path(rows.sparkSession, "bwt"))
    run_end = col("start") + col("size") + col("echoes") * (col("size") - length + 1)
    duplicates = (
        index.filter(col("end") >= length)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .select("digest")
    )
    spans = [
        fragments.filter(~col("crowded"))
        .drop("crowded", "size")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .transform(
            map_batches,
            partial(_find_repeats_by_suffix_sort, length, folder),
            "row_key string, start long, end long",
        ),
        lookup_join(index, duplicates, ["digest"]).select(
            "row_key", lit(0).alias("start"), "end"
        ),
        bounds.filter(col("echoes") > 0).select(
            "row_key", "start", run_end.alias("end")
        ),
    ]
    if shared_anchors.table.filter("crowded").count():
        spans.append(
            _find_repeats_by_window_digest(fragments.filter("crowded"), length)
        )
    return union_all(spans)


def _parts_outside_spans(spans_col: str, transform: Callable[[bytes], bytes]) -> Column:
    """Concatenate the parts of ``text`` outside the spans, applying ``transform`` to each.

    Texts without spans are not sent to the Python worker.
    """

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *[span[field] for span in spans for field in ("start", "end")],
            len(text),
        ]
        return b"".join(
            transform(text[start:end])
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists, strict=True)
        return pa.array(
            [
                strip_spans(text.as_py(), spans.as_py()) if text.is_valid else None
                for text, spans in rows
            ],
            pa.binary(),
        )

    text = col("text").cast("binary")
    return coalesce(
        strip_spans_udf(when(F.size(spans_col) > 0, text), spans_col), text, lit(b"")
    )


def _text_outside_spans(spans_col: str) -> Column:
    """Return ``text`` with the spans removed, dropping partial UTF-8 characters."""
    return _parts_outside_spans(
        spans_col, lambda part: part.decode(errors="ignore").encode()
    ).cast("string")


def _index_fragments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        yield batch.drop_columns("text").append_column(
            "cuts", compute_fragments(batch["text"], length)
        )


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_text_buffer(batch["text"])
        bounds = pa.RecordBatch.from_struct_array(batch["cuts"].flatten())
        rows = batch["cuts"].value_parent_indices()
        starts, sizes = (
            offsets[rows] + bounds["start"].to_numpy(),
            bounds["size"].to_numpy(),
        )
        for chunk in slices_by_weight(sizes, _BATCH_BYTES):
            contents = [
                data[pos : pos + size].tobytes()
                for pos, size in zip(starts[chunk], sizes[chunk], strict=True)
            ]
            fragments = bounds[chunk].append_column(
                "row_key", batch["row_key"].take(rows[chunk])
            )
            yield fragments.append_column("bytes", contents)


def _find_repeats_by_suffix_sort(
    length: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's repeated byte range. A fragment's windows all overlap, so it has at most one range."""
    for fragments in rebatch_by_group(
        batches, "anchor", min(_COLLECTION_BYTES // length, GROUP_LIMIT)
    ):
        leads = fragments["lead"].to_numpy()
        shifts = leads.max() - leads
        group_ids = np.unique(fragments["anchor"].to_numpy(), return_inverse=True)[1]
        columns = bwt.build_aligned_columns(to_text_buffer(fragments["bytes"]), shifts)
        first, last = bwt.find_repeated_columns(columns, group_ids, length, folder)
        base_offsets = fragments["start"].to_numpy() - shifts
        spans = {
            "row_key": fragments["row_key"],
            "start": base_offsets + first,
            "end": base_offsets + last + length,
        }
        yield pa.record_batch(spans).filter(first >= 0)


def _find_repeats_by_window_digest(fragments: DataFrame, length: int) -> DataFrame:
    """Find repeated byte ranges by counting window digests.

    Used instead of ``_find_repeats_by_suffix_sort`` for hot anchors that would overload a single task.
    """
    fragments = write_and_reload(
        fragments.select("row_key", "start", "bytes", digest("bytes").alias("kind")),
        "crowded",
    )
    windows = (
        fragments.groupBy("kind", "bytes")
        .count()
        .withColumn("offset", explode(sequence(lit(0), octet_length("bytes") - length)))
        .select(
            "kind",
            "count",
            "offset",
            digest(substring("bytes", col("offset") + 1, length)).alias("window"),
        )
    )
    repeated = (
        windows.groupBy("window")
        .agg(F.sum("count").alias("uses"))
        .filter("uses > 1")
        .select("window")
    )
    ranges = (
        lookup_join(windows, repeated, ["window"], "left_semi")
        .groupBy("kind")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )
    start = col("start")
    return lookup_join(fragments.drop("bytes"), ranges, ["kind"]).select(
        "row_key",
        (start + col("first")).alias("start"),
        (start + col("last") + length).alias("end"),
    )
