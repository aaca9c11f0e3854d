import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import assert_rows, make_df, get_physical_plan, settings
from tillroll.operators.joins import BROADCAST_LIMIT_SETTING, as_of_join, lookup_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    keys = ["hot"] * 30 + ["a", "a", "b", "unknown", None]
    df = make_df(
        spark, [(key, i % 2) for i, key in enumerate(keys)], "key string, n int"
    ).repartition(5)
    lookup = make_df(
        spark,
        [("hot", 1), ("a", 2), ("b", None), ("unused", 4), (None, 5)],
        "key string, code int",
    )
    assert_rows(lookup_join(df, lookup, ["key"], how), df.join(lookup, "key", how))


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(10)
    small_lookup, large_lookup = (
        df.withColumn("text", lit("x" * length)) for length in (1, 1000)
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert "Broadcast" in get_physical_plan(lookup_join(df, small_lookup, ["id"]))
        assert "Broadcast" not in get_physical_plan(
            lookup_join(df, large_lookup, ["id"])
        )


def test_shuffled_lookup_join_spreads_hot_key_across_partitions(
    spark, large_data_plans
):
    df = spark.range(8000, numPartitions=16).selectExpr("if(id % 10 > 0, 0, id) AS id")
    joined = lookup_join(df, spark.range(8000), ["id"])
    partition_sizes = [
        size
        for _, size in joined.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 4000


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_reference(spark, either_plan, forward):
    rng = random.Random(1)

    def random_rows():
        keys = ["hot", "hot", "a", None]
        times = [None, *range(12)]
        return [
            (rng.choice(keys), rng.choice(times), rng.choice("xyz")) for _ in range(60)
        ]

    probes, events = random_rows(), random_rows()
    direction = 1 if forward else -1
    expected = []
    for key, time, tag in {probe for probe in probes if None not in probe}:
        candidates = [
            (t, name)
            for k, t, name in events
            if k == key and t is not None and (t - time) * direction > 0
        ]
        expected.append(
            (
                key,
                time,
                tag,
                *min(
                    candidates,
                    key=lambda e: (e[0] * direction, e[1]),
                    default=(None, None),
                ),
            )
        )

    matched = as_of_join(
        make_df(spark, probes, "key string, time int, tag string"),
        make_df(spark, events, "key string, time int, name string"),
        ["key"],
        "time",
        forward=forward,
    )
    assert_rows(matched.select("key", "time", "tag", "match.*"), expected)
