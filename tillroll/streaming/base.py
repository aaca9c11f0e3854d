"""Streaming source for deliveries and the base class for streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.runtime import files
from tillroll.schemas import DELIVERY

# Split a large backlog into micro-batches so that only one has to be reprocessed after a failure.
FILES_PER_BATCH = 1000

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_deliveries(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a stream of ``DELIVERY`` rows from a Parquet landing directory or a single Parquet file."""
    files.require_path(spark, path, "deliveries")
    if not files.is_folder(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(DELIVERY).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Drop partition columns inferred from directories such as day=..., which only reflect the storage layout.
    return reader.parquet(path).select(DELIVERY.names)


class StreamingTable(ABC):
    """Base class for a persisted table that is updated from a stream of deliveries.

    The folder contains both the table and the query checkpoint. Restarting with the same folder resumes
    after a stop or failure without losing or duplicating lines.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table_folder = files.join(folder, "table")
        self._checkpoint_folder = files.join(folder, "checkpoint")

    def start(self, deliveries: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running if ``every`` is a trigger interval such as ``5 minutes``."""
        writer = self._writer(deliveries).option(
            "checkpointLocation", self._checkpoint_folder
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(deliveries.sparkSession):
            return writer.start()

    def catch_up(self, deliveries: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(deliveries).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        """Build the streaming transformation and configure its sink."""


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults for unset config keys. A query copies the session config when it starts."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
