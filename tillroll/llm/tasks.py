"""Helpers for running Python text processing within an executor's limited memory overhead.

Arrow batches are stored off-heap, with one copy in the executor and one in its Python worker. Workers are also reused
across tasks, and their allocators would otherwise retain the peak memory of the largest task.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.llm.arrays import MEBIBYTE

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below the operators' batch size, so they rarely have to split off a small remainder.
ARROW_BATCH_BYTES = 3 * MEBIBYTE

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused memory at the end of each task."""

    def map_and_release(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(map_and_release, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Return this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
