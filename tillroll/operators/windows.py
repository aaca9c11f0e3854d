"""Window aggregates that scale to large or skewed groups.

Spark evaluates a window partition in one task, and adaptive query execution does not split it. One customer, one
country or the entire scores table would each run on a single core. ``sliced_window`` range-partitions the sorted
rows into evenly sized slices, regardless of group boundaries, evaluates the window within each slice and
then combines the result with partial aggregates from the group's other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillroll.runtime.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_GROUP = "_group"

_EARLIER_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be evaluated over per-slice partial aggregates in the same way as over rows.

    ``over`` is the window function and ``summarise`` reduces a group's rows in one slice to a partial aggregate.
    ``combine`` merges the result within a slice with the result over the partial aggregates, which may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowAggregate:
    """Sum ``value`` over the group's preceding rows. The result is 0 for the first row."""
    return WindowAggregate(
        value,
        over=lambda v, window: coalesce(
            F.sum(v).over(window.rowsBetween(*_EARLIER_ROWS)), lit(0)
        ),
        summarise=F.sum,
        combine=lambda local_sum, preceding_sum: local_sum
        + coalesce(preceding_sum, lit(0)),
    )


def group_sum(value: Column) -> WindowAggregate:
    """Sum ``value`` over all rows of the group."""
    return WindowAggregate(
        value,
        over=lambda v, window: coalesce(
            F.sum(v).over(window.rowsBetween(*_ALL_ROWS)), lit(0)
        ),
        summarise=F.sum,
        combine=lambda local_sum, total_sum: coalesce(total_sum, local_sum),
    )


def last_before(value: Column) -> WindowAggregate:
    """Take the last non-null ``value`` from the group's preceding rows. Wrap it in a struct for ``lag`` semantics."""
    return WindowAggregate(
        value,
        over=lambda v, window: last(v, True).over(window.rowsBetween(*_EARLIER_ROWS)),
        summarise=lambda v: max_by(v, when(v.isNotNull(), col(_POSITION))),
        combine=coalesce,
    )


def sliced_window(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add a column for each named aggregate, computed over each group's rows in the given order.

    The sort key should be unique within a group, since tied rows cannot be split across tasks. The input is
    evaluated eagerly: Spark picks range boundaries by sampling, so a checkpoint is needed to keep them stable.
    """
    if not partition_by:
        return sliced_window(
            rows.withColumn("_all", lit(0)), ["_all"], order_by, **aggregates
        ).drop("_all")

    sort_cols = [*partition_by, *order_by]
    sliced_df = materialize(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    last_row = sliced_df.select(_SLICE).tail(1)
    num_slices = last_row[0][_SLICE] + 1 if last_row else 0
    slice_window = Window.partitionBy(_SLICE, *partition_by).orderBy(_POSITION)
    local_cols = {
        name: agg.over(agg.value, slice_window) for name, agg in aggregates.items()
    }
    if num_slices <= 1:
        return sliced_df.withColumns(local_cols).drop(_SLICE, _POSITION)

    group_key = struct(*partition_by)
    carry_df = _aggregate_across_slices(
        sliced_df.withColumn(_GROUP, group_key), aggregates
    )
    combined_cols = [
        agg.combine(col(name), col(_carry_column_name(name))).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        sliced_df.repartitionById(num_slices, col(_SLICE))
        .withColumns({**local_cols, _GROUP: group_key})
        .join(broadcast(carry_df), [_SLICE, _GROUP], "left")
        .select(*rows.columns, *combined_cols)
    )


def with_rank(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``place``, a global 1-based row number in the given order."""
    numbered_df = sliced_window(rows, [], order_by, place=sum_before(lit(1)))
    return numbered_df.withColumn("place", (col("place") + 1).cast("int"))


def top_n(rows: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based row number in ``place``."""
    # With a single partition, the generated IDs are consecutive and start at 0.
    top_df = (
        rows.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.withColumn("place", (monotonically_increasing_id() + 1).cast("int"))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _aggregate_across_slices(
    sliced_df: DataFrame, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Evaluate the windows over per-slice partial aggregates, for groups that may span multiple slices.

    Only the first and last group of a slice can cross its boundaries. Both broadcast tables therefore have at
    most two rows per slice, regardless of data volume.
    """
    boundary_groups_df = sliced_df.groupBy(_SLICE).agg(
        array(min_by(_GROUP, _POSITION), max_by(_GROUP, _POSITION)).alias("_edges")
    )
    partials_df = (
        sliced_df.join(broadcast(boundary_groups_df), _SLICE)
        .filter(array_contains("_edges", col(_GROUP)))
        .groupBy(_SLICE, _GROUP)
        .agg(
            *[agg.summarise(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carry_cols = [
        agg.over(col(name), group_window).alias(_carry_column_name(name))
        for name, agg in aggregates.items()
    ]
    return partials_df.select(_SLICE, _GROUP, *carry_cols)
