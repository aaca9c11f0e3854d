"""Data quality metrics for invoice lines, and comparison of raw and cleaned data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    when,
)

from tillroll.functions.dates import month_label, month_start, seconds_between
from tillroll.functions.numbers import format_percent, percent
from tillroll.functions.text import is_blank, is_credit_note
from tillroll.operators.conform import conform_to_schema
from tillroll.operators.csv_records import CsvFiles, position_of
from tillroll.operators.frames import named_struct
from tillroll.schemas import CLEAN_LINE, RAW_LINE


@dataclass(frozen=True)
class QualityMetric:
    """A single-column aggregate. It is omitted for tables that lack the column, unless ``always_listed`` is set."""

    name: str
    column: str
    aggregate: Callable[[Column], Column]
    is_time: bool = False
    is_percentage: bool = False
    always_listed: bool = False


def _missing_percentage(value: Column) -> Column:
    return coalesce(percent(count_if(value.isNull()), count("*")), lit(0.0))


# In report order, after `rows` and `cols`.
METRICS = (
    QualityMetric("date_min", "invoice_date", F.min, is_time=True),
    QualityMetric("date_max", "invoice_date", F.max, is_time=True),
    QualityMetric(
        "unique_customers", "customer_id", count_distinct, always_listed=True
    ),
    QualityMetric("unique_products", "stock_code", count_distinct, always_listed=True),
    QualityMetric("unique_invoices", "invoice_no", count_distinct, always_listed=True),
    QualityMetric(
        "credit_invoices_cnt",
        "invoice_no",
        lambda invoice_no: count_if(is_credit_note(invoice_no)),
    ),
    QualityMetric(
        "qty_negative_cnt", "quantity", lambda quantity: count_if(quantity < 0)
    ),
    QualityMetric("qty_zero_cnt", "quantity", lambda quantity: count_if(quantity == 0)),
    QualityMetric(
        "unitprice_le0_cnt", "unit_price", lambda price: count_if(price <= 0)
    ),
    QualityMetric(
        "desc_missing_cnt", "description", lambda text: count_if(text.isNull())
    ),
    QualityMetric(
        "desc_blank_cnt", "description", lambda text: count_if(is_blank(text))
    ),
    QualityMetric(
        "customerid_missing_cnt",
        "customer_id",
        lambda customer_id: count_if(customer_id.isNull()),
    ),
    QualityMetric(
        "customerid_missing_pct", "customer_id", _missing_percentage, is_percentage=True
    ),
    QualityMetric("isreturn_true_cnt", "is_return", count_if),
    QualityMetric(
        "isreturn_true_pct",
        "is_return",
        lambda c: percent(count_if(c), count(c)),
        is_percentage=True,
    ),
    QualityMetric(
        "totalprice_negative_cnt", "total_price", lambda total: count_if(total < 0)
    ),
    QualityMetric(
        "totalprice_zero_cnt", "total_price", lambda total: count_if(total == 0)
    ),
)

KEY_COUNTS = ("unique_customers", "unique_products", "unique_invoices")
DATE_RANGE = ("date_min", "date_max")

_METRICS_BY_NAME = {metric.name: metric for metric in METRICS}
_ORDINALS = {
    name: ordinal
    for ordinal, name in enumerate(["rows", "cols", *_METRICS_BY_NAME], start=1)
}

# Maps the shorter column names used in monitoring tables to their defect metrics.
_DEFECT_COLUMNS = {
    "credit_lines": "credit_invoices_cnt",
    "qty_negative": "qty_negative_cnt",
    "qty_zero": "qty_zero_cnt",
    "price_le0": "unitprice_le0_cnt",
    "desc_missing": "desc_missing_cnt",
    "desc_blank": "desc_blank_cnt",
    "customer_missing": "customerid_missing_cnt",
}


def metric_aggregates(*names: str) -> list[Column]:
    """Return the aggregate expressions for the given metrics, each aliased to its metric name."""
    return [_metric_aggregate(name).alias(name) for name in names]


def quality_metrics(lines: DataFrame) -> DataFrame:
    """Return one row per applicable metric, with ``ordinal``, ``metric`` and either ``num_value`` or ``ts_value``.

    Input columns may be missing, string-typed or named as in the CSV header.
    """
    typed_df = conform_to_schema(lines, CLEAN_LINE)
    available_metrics = [
        metric for metric in METRICS if metric.column in typed_df.columns
    ]
    null_metrics = [
        metric
        for metric in METRICS
        if metric.always_listed and metric not in available_metrics
    ]
    structs = [
        _metric_struct("rows", col("rows")),
        _metric_struct("cols", lit(len(lines.columns))),
        *[
            _metric_struct(metric.name, col(metric.name), metric.is_time)
            for metric in available_metrics
        ],
        *[_metric_struct(metric.name, lit(None)) for metric in null_metrics],
    ]
    return _aggregate_metrics(typed_df, available_metrics).select(
        inline(array_sort(array(*structs)))
    )


def quality_metrics_per_file(csv_files: CsvFiles) -> DataFrame:
    """Compute ``quality_metrics`` for the header columns of each raw CSV file, including files with no data rows."""
    metrics = [metric for metric in METRICS if metric.column in RAW_LINE.names]
    metrics_df = _aggregate_metrics(csv_files.lines(), metrics, ["file_name"])

    def to_struct(metric: QualityMetric) -> Column:
        in_header = position_of(metric.column).isNotNull()
        is_listed = in_header | lit(metric.always_listed)
        return when(
            is_listed,
            _metric_struct(
                metric.name, when(in_header, col(metric.name)), metric.is_time
            ),
        )

    structs = [
        _metric_struct("rows", col("rows")),
        _metric_struct("cols", col("width")),
        *map(to_struct, metrics),
    ]
    return (
        csv_files.layouts()
        .join(metrics_df, "file_name", "left")
        .fillna(0, metrics_df.columns)
        .select("file_name", inline(array_compact(array(*structs))))
    )


def compare_quality(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare raw and clean metrics side by side. ``delta`` is clean minus raw, in seconds for timestamps."""

    def get_metrics(lines: DataFrame, prefix: str) -> DataFrame:
        return quality_metrics(lines).withColumnsRenamed(
            {"num_value": f"{prefix}_num", "ts_value": f"{prefix}_ts"}
        )

    value_cols = ["raw_num", "clean_num", "raw_ts", "clean_ts"]
    delta = coalesce(
        col("clean_num") - col("raw_num"),
        seconds_between(col("raw_ts"), col("clean_ts")),
    )
    return (
        get_metrics(raw, "raw")
        .join(get_metrics(clean, "clean"), ["ordinal", "metric"], "full_outer")
        .select("ordinal", "metric", *value_cols, delta.alias("delta"))
    )


def with_formatted_percentages(comparison: DataFrame) -> DataFrame:
    """Add ``raw_shown`` and ``clean_shown``: the percentage metrics formatted as strings, e.g. ``7.50%``."""
    return comparison.withColumns(
        {
            f"{side}_shown": when(_is_percentage(), format_percent(col(f"{side}_num")))
            for side in ("raw", "clean")
        }
    )


def format_comparison(comparison: DataFrame) -> DataFrame:
    """Format the 19 rows as ``metric``, ``raw``, ``clean`` and ``delta`` strings in a single sorted partition."""

    def format_value(name: str) -> Column:
        value = col(name)
        is_count = ~_is_percentage() & (value == floor(value))
        return when(is_count, floor(value).cast("string")).otherwise(
            value.cast("string")
        )

    value_cols = [
        coalesce(col(f"{side}_ts").cast("string"), format_value(f"{side}_num")).alias(
            side
        )
        for side in ("raw", "clean")
    ]
    sorted_df = comparison.coalesce(1).sortWithinPartitions("ordinal")
    return sorted_df.select("metric", *value_cols, format_value("delta").alias("delta"))


def monthly_quality(raw: DataFrame) -> DataFrame:
    """Count distinct keys and defects per invoice month. Lines with a null date share one ``period``."""
    monthly_df = raw.groupBy(month_start(col("invoice_date")).alias("period")).agg(
        count("*").alias("line_count"),
        *metric_aggregates(*KEY_COUNTS),
        *_defect_counts(),
        _metric_aggregate("customerid_missing_pct").alias("customer_missing_pct"),
    )
    return monthly_df.withColumn("period", month_label(col("period")))


def quality_by_arrival_day(deliveries: DataFrame) -> DataFrame:
    """Return defect counts and the invoice date range per arrival day. Supports streaming input."""
    return deliveries.groupBy(
        col("received_at").cast("date").alias("received_day")
    ).agg(
        count("*").alias("line_count"),
        *_defect_counts(),
        *metric_aggregates(*DATE_RANGE),
    )


def credit_invoice_share(lines: DataFrame) -> DataFrame:
    """Return the distinct invoice count, and the count and percentage that are credit notes."""
    return (
        lines.select("invoice_no")
        .distinct()
        .agg(
            count("invoice_no").alias("invoices"),
            count_if(is_credit_note(col("invoice_no"))).alias("credit_invoices"),
        )
        .withColumn("credit_pct", percent(col("credit_invoices"), col("invoices")))
    )


def _metric_aggregate(name: str) -> Column:
    metric = _METRICS_BY_NAME[name]
    return metric.aggregate(col(metric.column))


def _aggregate_metrics(
    lines: DataFrame, metrics: Sequence[QualityMetric], group_cols: Sequence[str] = ()
) -> DataFrame:
    return lines.groupBy(*group_cols).agg(
        count("*").alias("rows"), *metric_aggregates(*[m.name for m in metrics])
    )


def _defect_counts() -> list[Column]:
    return [
        _metric_aggregate(metric).alias(column)
        for column, metric in _DEFECT_COLUMNS.items()
    ]


def _metric_struct(name: str, value: Column, is_time: bool = False) -> Column:
    num_value, ts_value = (lit(None), value) if is_time else (value, lit(None))
    return named_struct(
        ordinal=_ORDINALS[name],
        metric=name,
        num_value=num_value.cast("double"),
        ts_value=ts_value.cast("timestamp_ntz"),
    )


def _is_percentage() -> Column:
    return col("metric").isin(
        [metric.name for metric in METRICS if metric.is_percentage]
    )
