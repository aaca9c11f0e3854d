import threading
import time

from tillroll.runtime.concurrency import cache_capacity, run_concurrently


def test_actions_exceeding_cache_capacity_run_sequentially(spark):
    def timed_action(_):
        start = time.monotonic()
        time.sleep(0.2)
        return start, time.monotonic()

    intervals = run_concurrently(
        spark, timed_action, "abc", cached_bytes=cache_capacity(spark) // 2 + 1
    )
    assert (
        intervals["a"][1] <= intervals["b"][0]
        and intervals["b"][1] <= intervals["c"][0]
    )


def test_actions_within_cache_capacity_run_concurrently(spark):
    barrier = threading.Barrier(3, timeout=60)
    results = run_concurrently(
        spark, lambda _: barrier.wait(), "abc", cached_bytes=cache_capacity(spark) // 3
    )
    assert sorted(results.values()) == [0, 1, 2]


def test_action_larger_than_cache_still_runs(spark):
    assert run_concurrently(
        spark, str.upper, "ab", cached_bytes=2 * cache_capacity(spark)
    ) == {"a": "A", "b": "B"}
