"""Compute each customer's order and return history prior to each order.

The data is skewed: all anonymous buyers share one history and a wholesale customer can place a large share of the
orders. Long histories are therefore split into ranges and never processed by a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    last,
    lit,
    log2,
    percentile,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillroll.functions.dates import whole_days_between
from tillroll.operators.frames import named_struct, union_all
from tillroll.operators.joins import Lookup, lookup_join
from tillroll.operators.windows import (
    WindowAggregate,
    last_before,
    sliced_window,
    sum_before,
)
from tillroll.runtime.scratch import materialize
from tillroll.schemas import BASKET_KEYS

HISTORY_COLUMNS = [
    *BASKET_KEYS,
    "invoice_date",
    "past_orders",
    "past_returns",
    "return_rate",
    "prev_date",
    "gap_days",
]

# Approximate minimum number of lines per range when a customer's history is split.
LINES_PER_RANGE = 1_000_000
_SAMPLES_PER_RANGE = 10


def with_history(baskets: DataFrame) -> DataFrame:
    """Add ``past_orders``, ``past_returns``, ``return_rate``, ``prev_date`` and ``gap_days``.

    Each customer's baskets are ordered by time (nulls last), then by invoice number and country.
    Credit notes count as orders.
    """
    order_by = [asc_nulls_last("invoice_date"), "invoice_no", "country"]
    return _with_rates(
        sliced_window(baskets, ["customer_id"], order_by, **_history_aggregates())
    )


def checkpointed_history(
    baskets: DataFrame, lines: DataFrame, lines_per_stretch: int = LINES_PER_RANGE
) -> DataFrame:
    """Compute ``with_history`` with one shuffle and one checkpoint, given the baskets' source ``lines``.

    The lines are sampled up front to find range boundaries for the few customers whose history is too large for one
    task. Sampling affects only the partitioning, never the result.
    """
    aggregates = _history_aggregates()
    boundaries = _sample_range_boundaries(lines, lines_per_stretch)
    range_window = Window.partitionBy("customer_id", "stretch").orderBy(*_sort_keys())
    local_aggs = {
        name: aggregate.over(aggregate.value, range_window)
        for name, aggregate in aggregates.items()
    }
    if boundaries is None:
        return _with_rates(
            materialize(
                baskets.withColumn("stretch", lit(0))
                .withColumns(local_aggs)
                .drop("stretch")
            )
        )

    bucketed = boundaries.join(baskets, "left").withColumn(
        "stretch", _bisect_right("borders", struct(*_sort_keys()))
    )
    history = materialize(bucketed.drop("borders").withColumns(local_aggs))
    prior_ranges = (
        Window.partitionBy("customer_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_date = when(count("invoice_date") == count("*"), F.max("invoice_date"))
    range_offsets = (
        history.dropna(subset="stretch")
        .groupBy("customer_id", "stretch")
        .agg(
            F.sum(count("*")).over(prior_ranges).alias("orders_before"),
            F.sum(count_if("is_return")).over(prior_ranges).alias("returns_before"),
            last(last_date).over(prior_ranges).alias("date_before"),
        )
    )
    full_history = lookup_join(
        history, range_offsets, ["customer_id", "stretch"], "left"
    ).select(
        *baskets.columns,
        (col("past_orders") + zeroifnull("orders_before")).alias("past_orders"),
        (col("past_returns") + zeroifnull("returns_before")).alias("past_returns"),
        coalesce("previous", named_struct(invoice_date=col("date_before"))).alias(
            "previous"
        ),
    )
    return _with_rates(full_history)


def with_gaps(baskets: DataFrame, other_headers: DataFrame) -> DataFrame:
    """Add only ``gap_days`` to a small set of baskets, given the headers of all their customers' other baskets.

    Among other baskets with the same timestamp, only the first can affect the result. Each customer's history is
    therefore reduced to one row per timestamp before the shuffle.
    """
    first_per_timestamp = (
        other_headers.groupBy("customer_id", "invoice_date")
        .agg(F.min(struct("invoice_no", "country")).alias("first"))
        .select("customer_id", "invoice_date", "first.*")
    )
    timeline = union_all([baskets.withColumn("wanted", lit(True)), first_per_timestamp])
    return with_history(timeline).filter("wanted").select(*baskets.columns, "gap_days")


def with_carried_over_returns(history: DataFrame) -> DataFrame:
    """Set ``past_returns`` on each customer's first basket to the previous customer's total, sorting ids as strings.

    Order tables get this bug when a running count is lagged by one row across the whole table instead of
    within each customer. It is reproduced only to reconcile such tables; no feature uses it.
    """
    history = materialize(history)
    is_first = col("past_orders") == 0
    totals = history.groupBy("customer_id").agg(count_if("is_return").alias("returns"))
    lagged_totals = sliced_window(
        totals, [], ["customer_id"], inherited=last_before(col("returns"))
    )
    first_baskets = (
        history.filter(is_first)
        .join(lagged_totals, "customer_id")
        .withColumn("past_returns", coalesce("inherited", lit(0)))
    )
    return history.filter(~is_first).unionByName(first_baskets.select(history.columns))


def median_gap(history: DataFrame) -> float | None:
    """Return the exact median of the non-null ``gap_days``, or None if no customer has ordered twice.

    Gaps are whole days, so their cardinality is bounded by the date range rather than the data volume.
    """
    counts = history.groupBy("gap_days").count()
    return counts.agg(percentile("gap_days", 0.5, col("count"))).first()[0]


def _sort_keys() -> list[Column]:
    return [
        isnull("invoice_date").alias("undated"),
        *map(col, ("invoice_date", "invoice_no", "country")),
    ]


def _history_aggregates() -> dict[str, WindowAggregate]:
    return {
        "past_orders": sum_before(lit(1)),
        "past_returns": sum_before(col("is_return").cast("int")),
        "previous": last_before(struct("invoice_date")),
    }


def _sample_range_boundaries(lines: DataFrame, lines_per_stretch: int) -> Lookup | None:
    """Return the sorted range boundaries (``borders``) of each customer whose history needs splitting, if any.

    Across all customers there is at most one boundary per shuffle partition.
    """
    keys = lines.select("customer_id", *_sort_keys())
    sample = materialize(keys.sample(_SAMPLES_PER_RANGE / lines_per_stretch, seed=0))
    total, max_per_customer = (
        sample.groupBy("customer_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    step = max(
        _SAMPLES_PER_RANGE,
        (total or 0)
        // int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    if not max_per_customer or max_per_customer <= step:
        return None
    ranked = sliced_window(
        sample, ["customer_id"], sample.columns[1:], rank=sum_before(lit(1))
    )
    bounds = ranked.filter((col("rank") > 0) & (col("rank") % step == 0)).groupBy(
        "customer_id"
    )
    return Lookup(
        bounds.agg(sort_array(collect_set(struct(*_sort_keys()))).alias("borders")),
        ["customer_id"],
    )


def _bisect_right(array_col: str, target: Column) -> Column:
    """Count the elements <= ``target`` in a sorted array using binary search. Returns null for a null array."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(
            try_element_at(array_col, next_index) <= target, next_index
        ).otherwise(index)

    return F.aggregate(
        sequence(ceil(log2(array_size(array_col))).cast("int"), lit(0)), lit(0), advance
    )


def _with_rates(history: DataFrame) -> DataFrame:
    previous_date = col("previous.invoice_date")
    return history.withColumns(
        {
            "return_rate": try_divide("past_returns", "past_orders"),
            "prev_date": previous_date,
            "gap_days": whole_days_between(previous_date, col("invoice_date")),
        }
    ).drop("previous")
