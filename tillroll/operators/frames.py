"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.types import StructType

from tillroll.functions.numbers import as_double


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from literal columns."""
    return spark.range(1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return single_row_df(
        spark, *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    ).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def named_struct(**fields: Column | str | float) -> Column:
    """Build a struct from named fields. Values that are not columns become literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``variable_col`` and ``value``, a double with NaN replaced by null.

    Each column gets one extra row with a null value, so that it has a group even if the input is empty.
    """
    double_cols = [as_double(col(column)).alias(column) for column in columns]
    unpivoted = df.select(*keep, *double_cols).unpivot(
        list(keep), list(columns), variable_col, "value"
    )
    return union_all(
        [
            unpivoted,
            single_row_df(
                df.sparkSession, explode(lit(list(columns))).alias(variable_col)
            ),
        ]
    )
