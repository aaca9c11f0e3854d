from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from tests import support
from tests.support import assert_rows, make_df, collect_sorted
from tillroll.operators import quantiles
from tillroll.operators.windows import (
    group_sum,
    last_before,
    sliced_window,
    sum_before,
    top_n,
    with_rank,
)

groups_and_values = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "z", None]),
        st.none() | st.integers(-5, 5),
    ),
    max_size=40,
)


@given(groups_and_values)
@settings(max_examples=12, deadline=None, database=None)
def test_sliced_window_matches_python_reference(spark, pairs):
    rows = [(group, step, value) for step, (group, value) in enumerate(pairs)]
    expected = []
    for group, step, value in rows:
        group_rows = [
            (s, v) for g, s, v in reversed(rows) if g == group and v is not None
        ]
        preceding = [v for s, v in group_rows if s > step]
        expected.append(
            (
                group,
                step,
                value,
                sum(preceding),
                sum(v for _, v in group_rows),
                (preceding or [None])[-1],
            )
        )

    value = col("value")
    with support.settings(spark, support.LARGE_DATA_CONF):
        df = make_df(spark, rows, "name string, step int, value int")
        aggregates = {
            "before": sum_before(value),
            "total": group_sum(value),
            "last": last_before(value),
        }
        assert_rows(sliced_window(df, ["name"], [desc("step")], **aggregates), expected)


def test_last_before_forward_fills_across_all_null_slices(spark, large_data_plans):
    df = spark.range(400).withColumn("value", when(col("id") == 3, "only"))
    filled_df = sliced_window(df, [], ["id"], last=last_before(col("value")))
    assert collect_sorted(filled_df, "id", "last") == [
        (i, "only" if i > 3 else None) for i in range(400)
    ]


def test_skewed_group_is_split_across_partitions(spark, large_data_plans):
    df = spark.range(40_000).withColumn(
        "name", when(col("id") < 36_000, -1).otherwise(col("id"))
    )
    windowed_df = sliced_window(df, ["name"], ["id"], before=sum_before(lit(1)))
    partition_stats = (
        windowed_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max("before"))
    )
    _, partition_sizes, max_running_counts = zip(
        *partition_stats.collect(), strict=True
    )
    assert max(partition_sizes) < 40_000 / 4
    assert max(max_running_counts) == 35_999


def test_rank_breaks_ties_by_secondary_sort_columns(spark, either_plan):
    df = make_df(
        spark, [("b", 2), ("c", 9), ("a", 2), ("d", 1)], "name string, score int"
    )
    order_by = [desc("score"), "name"]
    assert collect_sorted(with_rank(df, order_by), "place", "name") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
        (4, "d"),
    ]
    assert collect_sorted(top_n(df, 2, order_by), "place", "name") == [
        (1, "c"),
        (2, "a"),
    ]
    assert_rows(top_n(df, 10, order_by), with_rank(df, order_by))


@given(
    st.lists(st.integers(-4, 4) | st.integers(-(10**9), 10**9), min_size=2, max_size=40)
)
@settings(max_examples=8, deadline=None, database=None)
def test_quantiles_and_stddev_match_numpy(spark, values):
    probabilities = [Fraction(0), *quantiles.QUARTILES.values(), Fraction(1)]
    with support.settings(spark, support.LARGE_DATA_CONF):
        df = make_df(spark, [(value,) for value in [*values, None]], "number long")
        distribution = quantiles.cumulative_distribution(
            quantiles.value_counts(df, "number")
        )
        *interpolated, low_tertile, stddev = distribution.agg(
            *map(quantiles.quantile, probabilities),
            quantiles.lower_quantile(Fraction(1, 3)),
            quantiles.sample_stddev(),
        ).first()
    assert interpolated == pytest.approx(
        np.quantile(values, [float(p) for p in probabilities])
    )
    assert low_tertile == sorted(values)[(len(values) - 1) // 3]
    assert stddev == pytest.approx(np.std(values, ddof=1))
