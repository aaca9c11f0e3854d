"""Base class for incremental tables, with exactly-once processing of deliveries."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.deliveries import deduplicate_deliveries
from tillroll.runtime.scratch import materialize
from tillroll.sources.store import TableLayout, TableStore


class IncrementalTable(ABC):
    """A persisted table that is initialized from the booked lines and then updated with batches of deliveries.

    Processed delivery IDs are committed atomically with their changes. Batches can therefore be replayed,
    overlap or arrive out of order, even after a restart, and the result still matches a full rebuild.
    """

    LAYOUTS: ClassVar[Mapping[str, TableLayout]] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = path
        self._store = TableStore(spark, path, self.LAYOUTS)

    def initialize(self, booked_lines: DataFrame) -> None:
        """Run the initial load from the raw booked lines. Do nothing if the table is already initialized."""
        if not self._store.has("absorbed"):
            empty_ids = self._spark.range(0).toDF("delivery_id")
            self._store.commit(
                absorbed=empty_ids, **self._initial(clean_lines(booked_lines))
            )

    def apply(self, deliveries: DataFrame) -> bool:
        """Apply a batch of raw deliveries and return whether it contained any new clean lines."""
        if not self._store.has("absorbed"):
            raise FileNotFoundError(
                f"The table in {self._folder} must first be initialized with booked lines"
            )
        min_id, max_id = deliveries.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        # IDs tend to increase over time, so this range filter lets the scan skip most of the stored IDs.
        processed_ids = self._store.read("absorbed").filter(
            col("delivery_id").between(min_id, max_id)
        )
        new_lines = materialize(
            deduplicate_deliveries(clean_lines(deliveries)).join(
                processed_ids, "delivery_id", "left_anti"
            )
        )
        if new_lines.isEmpty():
            return False
        changes = self._changes(new_lines)
        if not all(map(self._store.has, changes)):
            raise ValueError(
                f"{self._folder} holds another kind of table than {type(self).__name__}"
            )
        self._store.commit(absorbed=new_lines.select("delivery_id"), **changes)
        return True

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def _initial(self, lines: DataFrame) -> dict[str, DataFrame]:
        """Build the initial contents of each stored table from the clean booked lines."""

    @abstractmethod
    def _changes(self, lines: DataFrame) -> dict[str, DataFrame]:
        """Compute the rows to append or upsert into each stored table from clean, unprocessed lines."""
