"""Streaming table implementations, built on the same operators as the batch jobs."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.incremental.base import IncrementalTable
from tillroll.incremental.orders import BasketScores
from tillroll.incremental.returned_sales import ReturnedSales
from tillroll.ml.model import ReturnModel
from tillroll.operators import baskets, customers, quality, sales
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.deliveries import deduplicate_deliveries, distinct_keys
from tillroll.operators.frames import empty_df
from tillroll.runtime import files
from tillroll.schemas import BASKET_KEYS, DELIVERY, RAW_LINE
from tillroll.sources.store import INVOICE_RANGE, TableLayout, TableStore
from tillroll.streaming.base import StreamingTable


class StreamingCleanLines(StreamingTable):
    """Every delivered line with a valid price, cleaned and appended exactly once."""

    def read(self) -> DataFrame:
        schema = clean_lines(empty_df(self._spark, DELIVERY)).schema
        return self._spark.read.schema(schema).parquet(self._table_folder)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        lines = deduplicate_deliveries(clean_lines(deliveries))
        return lines.writeStream.format("parquet").option("path", self._table_folder)


class _StreamingAggregate(StreamingTable):
    """A stateful aggregation whose updated rows are upserted into the table after each micro-batch.

    Writes are idempotent because a replayed batch produces the same rows.
    """

    LAYOUT: ClassVar[TableLayout]

    def read(self) -> DataFrame:
        store = self._store()
        if store.has("rows"):
            return store.read("rows")
        files.require_path(self._spark, self._checkpoint_folder, "a live table")
        return self._aggregate(empty_df(self._spark, DELIVERY))

    @abstractmethod
    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        """Build the streaming aggregation from raw deliveries, which have not been deduplicated yet."""

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        store = self._store()
        writer = self._aggregate(deliveries).writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: store.commit(rows=batch_df))

    def _store(self) -> TableStore:
        return TableStore(self._spark, self._table_folder, {"rows": self.LAYOUT})


class StreamingQualityCounters(_StreamingAggregate):
    """Counts of data quality issues in incoming lines, by arrival day."""

    LAYOUT = TableLayout(["received_day"])

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        return quality.quality_by_arrival_day(deduplicate_deliveries(deliveries))


class StreamingWeeklySales(_StreamingAggregate):
    """Revenue and return rate per week. Late-arriving lines update their original week, however old."""

    LAYOUT = TableLayout(["week_start"])

    def read(self) -> DataFrame:
        return sales.format_for_report(super().read())

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        metrics = sales.line_metrics(clean_lines(deliveries), keep=["delivery_id"])
        return sales.sum_by_week(deduplicate_deliveries(metrics))


class StreamingBaskets(_StreamingAggregate):
    """Baskets aggregated from lines that may span any number of micro-batches."""

    LAYOUT = TableLayout(BASKET_KEYS, INVOICE_RANGE)

    def read(self) -> DataFrame:
        return baskets.summarise_totals(super().read())

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        lines = clean_lines(deliveries).drop("description")
        products = distinct_keys(
            baskets.filter_product_lines(lines), baskets.PRODUCT_KEYS
        )
        return baskets.merge_totals(
            baskets.partial_totals(deduplicate_deliveries(lines), products)
        )


class StreamingCustomerRfm(_StreamingAggregate):
    """RFM metrics per customer. Recency is computed on read because a new line can change it for every customer."""

    LAYOUT = TableLayout(["customer_id"], "customer_id")

    def read(self) -> DataFrame:
        return customers.with_recency(super().read()).select(
            "customer_id", "last_date", *customers.rfm_columns()
        )

    def _aggregate(self, deliveries: DataFrame) -> DataFrame:
        lines = clean_lines(deliveries).drop("description")
        invoices = distinct_keys(lines, ["customer_id", "invoice_no"])
        return customers.running_customer_totals(
            deduplicate_deliveries(lines), invoices
        )


class _IncrementalStreamingTable(StreamingTable):
    """A table that applies each micro-batch as an increment because its updates require sorting or history."""

    def read(self) -> DataFrame:
        return self._open().read()

    @abstractmethod
    def _open(self) -> IncrementalTable:
        """Open the latest snapshot of the underlying incremental table."""

    def _booked(self) -> DataFrame:
        """Return the raw lines used to initialize the table."""
        return empty_df(self._spark, RAW_LINE)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        table = self._open()
        table.initialize(self._booked())
        return deliveries.writeStream.foreachBatch(
            lambda batch_df, _: table.apply(batch_df)
        )


class StreamingReturnedSales(_IncrementalStreamingTable):
    """Sales lines, flagged as soon as they are matched to a return within 30 days.

    Avoids a stream-stream join, which would pair every sale with every return for the same customer and product.
    """

    def _open(self) -> IncrementalTable:
        return ReturnedSales(self._spark, self._table_folder)


class StreamingBasketScores(_IncrementalStreamingTable):
    """Predictions from a saved model for delivered baskets, using the raw ``booked`` lines as history.

    Unchanged baskets are not rescored, so a new model needs a new folder. See ``BasketScores`` for ``booked_totals``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        booked: DataFrame,
        model_path: str,
        booked_totals: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._booked_lines = booked
        self._booked_totals = booked_totals
        self._model = ReturnModel.load(spark, model_path)

    def _open(self) -> IncrementalTable:
        return BasketScores(
            self._spark, self._table_folder, self._model, self._booked_totals
        )

    def _booked(self) -> DataFrame:
        return self._booked_lines
