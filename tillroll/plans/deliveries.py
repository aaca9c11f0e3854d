"""Incremental and streaming queries that update stored tables from line deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental.base import IncrementalTable
from tillroll.incremental.ledger import CleanLines, MonthlyMetrics
from tillroll.incremental.orders import Baskets, OrderHistory
from tillroll.jobs.prediction import MODEL
from tillroll.ml.model import DEFAULT_SETTINGS, ReturnModel, TreeSettings
from tillroll.operators.baskets import basket_totals
from tillroll.operators.deliveries import split_by_arrival
from tillroll.plans.inputs import load_clean_ledger, train_ledger_experiment
from tillroll.runtime import files
from tillroll.runtime.scratch import new_scratch_path, write_and_reload
from tillroll.sources.tables import INVOICE_LINES, LINE_DELIVERIES
from tillroll.streaming import tables as live
from tillroll.streaming.base import read_deliveries

INCREMENTS = 2


def merge_delivered_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge all deliveries into the clean lines table, deduplicating resent deliveries, and return it."""
    return _ingest_backlog(
        CleanLines(spark, output or new_scratch_path(spark, "clean_lines")),
        spark,
        data_dir,
    )


def upsert_baskets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert delivered invoices into the baskets table and return it."""
    return _ingest_backlog(
        Baskets(spark, output or new_scratch_path(spark, "baskets")), spark, data_dir
    )


def refresh_order_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the customer order history table with new and backdated orders and return it."""
    return _ingest_backlog(
        OrderHistory(spark, output or new_scratch_path(spark, "order_history")),
        spark,
        data_dir,
    )


def refresh_monthly_figures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the monthly metrics for late-arriving lines and return them with each month's revenue adjustment."""
    return _ingest_backlog(
        MonthlyMetrics(spark, output or new_scratch_path(spark, "monthly_figures")),
        spark,
        data_dir,
    )


def stream_clean_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean lines from the delivery stream and append them exactly once."""
    return live.StreamingCleanLines(
        spark, output or new_scratch_path(spark, "live_lines")
    ).catch_up(_read_delivery_stream(spark, data_dir))


def stream_quality_counters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count data quality issues in the delivery stream by arrival date."""
    output = output or new_scratch_path(spark, "live_quality")
    return live.StreamingQualityCounters(spark, output).catch_up(
        _read_delivery_stream(spark, data_dir)
    )


def stream_weekly_sales(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute weekly revenue and return rate from the delivery stream, updating past weeks with late data."""
    return live.StreamingWeeklySales(
        spark, output or new_scratch_path(spark, "live_weeks")
    ).catch_up(_read_delivery_stream(spark, data_dir))


def stream_baskets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the delivery stream into one basket per order."""
    return live.StreamingBaskets(
        spark, output or new_scratch_path(spark, "live_baskets")
    ).catch_up(_read_delivery_stream(spark, data_dir))


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) from the delivery stream."""
    return live.StreamingCustomerRfm(
        spark, output or new_scratch_path(spark, "live_rfm")
    ).catch_up(_read_delivery_stream(spark, data_dir))


def stream_returned_sales(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find streamed sale lines followed by a matching streamed return within 30 days."""
    return live.StreamingReturnedSales(
        spark, output or new_scratch_path(spark, "live_returns")
    ).catch_up(_read_delivery_stream(spark, data_dir))


def stream_score_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = DEFAULT_SETTINGS,
    output: str | None = None
) -> DataFrame:
    """Score streamed orders with the model saved under ``output``, training it on the ledger if it is missing."""
    output = output or new_scratch_path(spark, "live_scores")
    model_path = files.join(output, MODEL)
    totals = None
    if not ReturnModel.is_saved(spark, model_path):
        totals = write_and_reload(
            basket_totals(load_clean_ledger(spark, data_dir)), "basket_totals"
        )
        train_ledger_experiment(spark, data_dir, settings, totals).model.save(
            spark, model_path
        )
    scores_table = live.StreamingBasketScores(
        spark, output, INVOICE_LINES.read(spark, data_dir), model_path, totals
    )
    return scores_table.catch_up(_read_delivery_stream(spark, data_dir))


def _ingest_backlog(
    table: IncrementalTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    table.initialize(INVOICE_LINES.read(spark, data_dir))
    for increment in split_by_arrival(
        LINE_DELIVERIES.read(spark, data_dir), INCREMENTS
    ):
        table.apply(increment)
    return table.read()


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, LINE_DELIVERIES.path(data_dir))
