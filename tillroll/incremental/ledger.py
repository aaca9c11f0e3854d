"""Incremental tables for clean lines and their monthly metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from tillroll.functions.numbers import sum_or_zero
from tillroll.incremental.base import IncrementalTable
from tillroll.operators import sales
from tillroll.schemas import CLEAN_LINE
from tillroll.sources.store import TableLayout


class CleanLines(IncrementalTable):
    """Append-only table of all clean lines. ``delivery_id`` is null for booked lines."""

    def read(self) -> DataFrame:
        return self._store.read("lines")

    def _initial(self, lines: DataFrame) -> dict[str, DataFrame]:
        return self._changes(lines.withColumn("delivery_id", lit(None).cast("long")))

    def _changes(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {"lines": lines.select("delivery_id", *CLEAN_LINE.names)}


class MonthlyMetrics(IncrementalTable):
    """Revenue and return rate per month, with the cumulative ``revenue_change`` from deliveries."""

    LAYOUTS = {"months": TableLayout(["month_start"])}

    def read(self) -> DataFrame:
        return sales.format_for_report(self._store.read("months")).select(
            "month_start",
            "line_count",
            "return_lines",
            "return_pct",
            "revenue",
            col("revenue_change").cast("double"),
        )

    def _initial(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {
            "months": _aggregate_by_month(lines).withColumn(
                "revenue_change", lit(0).cast("decimal(38,3)")
            )
        }

    def _changes(self, lines: DataFrame) -> dict[str, DataFrame]:
        deltas = _aggregate_by_month(lines).withColumns(
            {"revenue_change": col("revenue"), "touched": lit(True)}
        )
        sum_exprs = [
            sum_or_zero(name).alias(name)
            for name in (*sales.SALES_METRICS, "revenue_change")
        ]
        merged_totals = (
            deltas.unionByName(self._store.read("months"), allowMissingColumns=True)
            .groupBy("month_start")
            .agg(*sum_exprs, bool_or("touched").alias("touched"))
        )
        return {"months": merged_totals.filter("touched").drop("touched")}


def _aggregate_by_month(lines: DataFrame) -> DataFrame:
    return sales.sum_by_month(sales.line_metrics(lines))
