"""Data profiling: sample rows, data types, null counts, summary statistics and table shapes.

Functions that take ``datasets`` profile several named tables and union the results, labelled by a ``dataset`` column.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    inline,
    lit,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from tillroll.functions.dates import epoch_seconds
from tillroll.functions.numbers import as_double
from tillroll.operators import quality, quantiles
from tillroll.operators.frames import single_row_df, named_struct, union_all


def preview(
    table: DataFrame, order_by: Sequence[str] = (), num_rows: int = 5
) -> DataFrame:
    """Return the first rows in a deterministic order: by ``order_by``, then all other columns, nulls last."""
    sort_cols = [*order_by, *[name for name in table.columns if name not in order_by]]
    return table.orderBy(*map(asc_nulls_last, sort_cols)).limit(num_rows)


def column_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, non-null count and null count of every column."""

    def profile_columns(table: DataFrame) -> DataFrame:
        column_stats = [
            named_struct(
                column_name=name,
                data_type=data_type,
                non_null_count=count(name),
                null_count=count("*") - count(name),
            )
            for name, data_type in table.dtypes
        ]
        return table.agg(array(*column_stats).alias("cells")).select(inline("cells"))

    return _per_dataset(datasets, profile_columns)


def describe_numeric(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles of every numeric and timestamp column.

    Timestamps are converted to epoch seconds. Nulls and NaN are ignored.
    """
    group_cols = ["dataset", "column_name"]
    return (
        quantiles.cumulative_distribution(
            _per_dataset(datasets, _numeric_counts), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("value_count"),
            F.max("mean").alias("mean"),
            quantiles.sample_stddev().alias("std"),
            F.min("value").alias("min_value"),
            *[
                quantiles.quantile(probability).alias(name)
                for name, probability in quantiles.QUARTILES.items()
            ],
            F.max("value").alias("max_value"),
        )
    )


def key_overview(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact distinct customer, product and invoice counts and the date range of each invoice line table."""
    metric_names = [*quality.KEY_COUNTS, *quality.DATE_RANGE]
    return _per_dataset(
        datasets, lambda lines: lines.agg(*quality.metric_aggregates(*metric_names))
    )


def shapes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of every table."""

    def get_shape(table: DataFrame) -> DataFrame:
        return table.agg(
            count("*").alias("row_count"), lit(len(table.columns)).alias("column_count")
        )

    return _per_dataset(datasets, get_shape)


def _numeric_counts(table: DataFrame) -> DataFrame:
    def count_values(field: StructField) -> DataFrame:
        # Count in the original data type so that only the distinct values need casting.
        value = col("value")
        is_timestamp = isinstance(field.dataType, TimestampNTZType)
        numeric_value = epoch_seconds(value) if is_timestamp else as_double(value)
        return quantiles.value_counts(table, field.name).select(
            lit(field.name).alias("column_name"), numeric_value.alias("value"), "weight"
        )

    fields = [
        field
        for field in table.schema
        if isinstance(field.dataType, NumericType | TimestampNTZType)
    ]
    column_names = explode(lit([field.name for field in fields])).alias("column_name")
    return union_all(
        [*map(count_values, fields), single_row_df(table.sparkSession, column_names)]
    )


def _per_dataset(
    datasets: Mapping[str, DataFrame], profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profiler(table).select(lit(name).alias("dataset"), "*")
        for name, table in datasets.items()
    )
