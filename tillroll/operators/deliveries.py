"""Late-arriving lines, received after the ledger has closed. Sources resend duplicates, often much later."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.dates import timestamp_ntz_literal


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate delivered lines by ``delivery_id``.

    In a streaming query this keeps every id in the state store. A watermark would bound that state, but would also
    drop late lines, and deliveries arrive in any order.
    """
    return _deduplicate_by_key(deliveries, ["delivery_id"])


def distinct_keys(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct combinations of ``columns``. A stream emits each in the first micro-batch that contains it."""
    return _deduplicate_by_key(lines.select(*columns), list(columns))


def split_by_arrival(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into batches that cover equal ranges of ``received_at``, earliest first.

    Falls back to equal ranges of ``delivery_id`` if all rows have the same arrival time.
    """
    bound_aggs = [
        agg_fn(name)
        for name in ("received_at", "delivery_id")
        for agg_fn in (F.min, F.max)
    ]
    min_ts, max_ts, min_id, max_id = deliveries.agg(*bound_aggs).first()
    if min_ts is None:
        return []
    batches, remaining = [], deliveries
    for i in range(1, num_batches):
        if min_ts < max_ts:
            within_cutoff = col("received_at") <= timestamp_ntz_literal(
                min_ts + (max_ts - min_ts) * i // num_batches
            )
        else:
            within_cutoff = (
                col("delivery_id") <= min_id + (max_id - min_id) * i // num_batches
            )
        batches.append(remaining.filter(within_cutoff))
        remaining = deliveries.filter(~within_cutoff)
    return [*batches, remaining]


def _deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Apply ``dropDuplicates`` without sending all rows of a hot key to one task.

    A batch query already drops duplicates before its shuffle, but a streaming query does so only afterwards. For
    streams, each task first deduplicates within each of its Arrow batches, which is stateless.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(keys)
