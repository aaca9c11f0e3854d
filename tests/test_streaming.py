import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    at,
    make_line,
    shuffled_batches,
    stopping,
    collect_sorted,
    write_parquet,
)
from tillroll.plans import deliveries_sql
from tillroll.runtime.files import Journal
from tillroll.schemas import DELIVERY
from tillroll.streaming import tables as live
from tillroll.streaming.base import read_deliveries

FINAL_RESULT_SQL = {
    live.StreamingQualityCounters: deliveries_sql.STREAM_QUALITY_COUNTERS,
    live.StreamingWeeklySales: deliveries_sql.STREAM_WEEKLY_SALES,
    live.StreamingBaskets: deliveries_sql.STREAM_BASKETS,
    live.StreamingCustomerRfm: deliveries_sql.STREAM_CUSTOMER_RFM,
    live.StreamingReturnedSales: deliveries_sql.STREAM_RETURNED_SALES,
}


class StreamHarness:
    """Writes deliveries to an input directory and restarts the streaming query on each ``catch_up`` call."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.output = base_dir / "output"
        self.folder = base_dir / "inbox"
        self.folder.mkdir()

    def deliver(self, rows):
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", rows, DELIVERY
        )

    def stream(self):
        return read_deliveries(self.spark, str(self.folder), files_per_batch=1)

    def catch_up(self, table_cls):
        return table_cls(self.spark, str(self.output)).catch_up(self.stream())


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("kind", FINAL_RESULT_SQL)
def test_stream_is_exactly_once_on_failure_before_or_after_commit(
    awkward_dir, inbox, kind
):
    first_batch, *remaining_batches = shuffled_batches(awkward_dir, 3)
    inbox.deliver(first_batch)
    inbox.catch_up(kind)
    for rows in remaining_batches:
        inbox.deliver(rows)

    for fail_after_commit in (False, True):
        with stopping(Journal, "append", fail_after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            inbox.catch_up(kind)

    assert_matches_sql(inbox.catch_up(kind), FINAL_RESULT_SQL[kind], awkward_dir)


def test_clean_lines_are_appended_once_across_restarts(awkward_dir, inbox):
    batches = shuffled_batches(awkward_dir, 2)
    for rows in [*batches, batches[0]]:
        inbox.deliver(rows)
        lines = inbox.catch_up(live.StreamingCleanLines)
    assert_matches_sql(lines, deliveries_sql.STREAM_CLEAN_LINES, awkward_dir)


def test_late_sale_is_matched_then_rematched_to_earlier_return(inbox):
    arrivals = [
        ("C2", "2011-01-20", []),
        ("1", "2011-01-01", ["2011-01-20"]),
        ("C3", "2011-01-10", ["2011-01-10"]),
    ]
    for i, (invoice, day, expected) in enumerate(arrivals):
        inbox.deliver([(i, at("2012-01-01"), *make_line(invoice, time=day))])
        matches = inbox.catch_up(live.StreamingReturnedSales)
        assert collect_sorted(matches, "first_return_date") == [
            (at(day),) for day in expected
        ]


def test_running_stream_applies_year_late_data_and_uses_rocksdb_state_store(
    spark, inbox
):
    weekly_sales = live.StreamingWeeklySales(spark, str(inbox.output))
    query = weekly_sales.start(inbox.stream(), every="100 milliseconds")
    try:
        for i, day in enumerate(["2011-01-03", "2012-01-02", "2011-01-09"]):
            inbox.deliver([(i, at("2012-01-03"), *make_line(time=day))])
            query.processAllAvailable()
        state_metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    finally:
        query.stop()

    assert collect_sorted(weekly_sales.read(), "week_start", "revenue") == [
        (at("2011-01-03").date(), 4),
        (at("2012-01-02").date(), 2),
    ]
    assert any(name.startswith("rocksdb") for name in state_metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_most_duplicates_are_dropped_before_shuffle(spark, inbox):
    inbox.deliver(
        [(1, at("2012-01-01"), *make_line())] * 30_000
        + [(2, at("2012-01-01"), *make_line())]
    )
    table = live.StreamingBaskets(spark, str(inbox.output))
    query = table.start(inbox.stream())
    query.awaitTermination()

    assert collect_sorted(table.read(), "basket_size", "unique_products") == [(2, 1)]
    state_metrics = [
        operator["customMetrics"] for operator in query.lastProgress["stateOperators"]
    ]
    assert (
        0
        < sum(metrics.get("numDroppedDuplicateRows", 0) for metrics in state_metrics)
        < 10
    )


@pytest.mark.parametrize("kind", [*FINAL_RESULT_SQL, live.StreamingCleanLines])
def test_empty_input_dir_yields_empty_table(empty_dir, inbox, kind):
    assert_matches_sql(
        inbox.catch_up(kind),
        FINAL_RESULT_SQL.get(kind, deliveries_sql.STREAM_CLEAN_LINES),
        empty_dir,
    )


def test_partitioned_input_dir_adds_no_partition_columns(inbox):
    (inbox.folder / "day=2012-01-01").mkdir()
    write_parquet(
        inbox.folder / "day=2012-01-01" / "0.parquet",
        [(1, at("2012-01-01"), *make_line())],
        DELIVERY,
    )
    assert inbox.stream().schema == DELIVERY
    assert collect_sorted(inbox.catch_up(live.StreamingCleanLines)) == [
        (1, at("2012-01-01"), *make_line(), False, 2)
    ]


def test_missing_input_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="deliveries"):
        read_deliveries(spark, str(tmp_path / "absent"))
