import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    make_line,
    sample_data_dir,
    settings,
    shuffled_batches,
    stopping,
    collect_sorted,
)
from tillroll.incremental.ledger import CleanLines, MonthlyMetrics
from tillroll.incremental.orders import Baskets, OrderHistory
from tillroll.operators.deliveries import split_by_arrival
from tillroll.operators.frames import union_all
from tillroll.plans import deliveries_sql
from tillroll.plans.deliveries import refresh_monthly_figures
from tillroll.runtime.files import Journal
from tillroll.schemas import DELIVERY
from tillroll.sources.store import PARTITION_BYTES_SETTING, TableStore
from tillroll.sources.tables import INVOICE_LINES, LINE_DELIVERIES

FULL_REBUILD_SQL = {
    CleanLines: deliveries_sql.MERGE_DELIVERED_LINES,
    MonthlyMetrics: deliveries_sql.REFRESH_MONTHLY_FIGURES,
    Baskets: deliveries_sql.UPSERT_BASKETS,
    OrderHistory: deliveries_sql.REFRESH_ORDER_HISTORY,
}


@pytest.mark.parametrize("kind", FULL_REBUILD_SQL)
def test_out_of_order_replayed_and_interrupted_batches_match_full_rebuild(
    spark, awkward_dir, tmp_path, kind
):
    def open_table():
        return kind(spark, str(tmp_path))

    base_lines = INVOICE_LINES.read(spark, awkward_dir)
    first, second, third = (
        make_df(spark, rows, DELIVERY) for rows in shuffled_batches(awkward_dir, 3)
    )

    open_table().initialize(base_lines)
    assert open_table().apply(first)
    with stopping(Journal, "append"), pytest.raises(Stopped):
        open_table().apply(second)
    open_table().initialize(base_lines)
    assert not open_table().apply(first)
    assert open_table().apply(third.union(first))
    assert open_table().apply(second)

    assert_matches_sql(open_table().read(), FULL_REBUILD_SQL[kind], awkward_dir)


def test_backdated_order_rewrites_only_affected_customer_history(
    spark, small_ledger, tmp_path
):
    table = OrderHistory(spark, str(tmp_path))
    table.initialize(small_ledger)
    files_before = set(table.read().inputFiles())

    table.apply(
        make_df(
            spark,
            [
                (
                    1,
                    at("2012-01-01"),
                    *make_line("C0", time="2011-09-07 10:00", customer="2"),
                )
            ],
            DELIVERY,
        )
    )

    files_after = set(table.read().inputFiles())
    assert files_before < files_after
    written = spark.read.parquet(*files_after - files_before)
    assert collect_sorted(
        written, "past_orders", "invoice_no", "past_returns", "gap_days"
    ) == [
        (0, "C0", 0, None),
        (1, "1004", 1, 3),
        (2, "1005", 1, 0),
        (3, "C1006", 1, 30),
    ]


def test_appending_latest_order_does_not_rewrite_earlier_orders(
    spark, small_ledger, tmp_path
):
    table = OrderHistory(spark, str(tmp_path))
    table.initialize(small_ledger)
    files_before = set(table.read().inputFiles())
    table.apply(
        make_df(
            spark,
            [
                (
                    1,
                    at("2012-01-01"),
                    *make_line("2000", time="2011-12-31 10:00", customer="2"),
                )
            ],
            DELIVERY,
        )
    )
    written = spark.read.parquet(*set(table.read().inputFiles()) - files_before)
    assert collect_sorted(written, "invoice_no", "past_orders") == [("2000", 3)]


@pytest.mark.parametrize("kind", [Baskets, OrderHistory])
def test_single_invoice_update_prunes_partitions(spark, tmp_path, monkeypatch, kind):
    table = kind(spark, str(tmp_path))
    scan_fractions = set()
    original_read = TableStore.read
    with settings(spark, {PARTITION_BYTES_SETTING: "6000"}):
        table.initialize(INVOICE_LINES.read(spark, sample_data_dir("sf0.01")))

    def spy_read(store, name, matching=None):
        df = original_read(store, name, matching)
        if matching:
            scan_fractions.add(
                spark.read.parquet(*df.inputFiles()).count()
                / original_read(store, name).count()
            )
        return df

    monkeypatch.setattr(TableStore, "read", spy_read)
    invoice, customer = (
        table.read()
        .filter("length(customer_id) = 5")
        .select("invoice_no", "customer_id")
        .first()
    )
    assert table.apply(
        make_df(
            spark,
            [(1, at("2012-01-01"), *make_line(invoice, customer=customer))],
            DELIVERY,
        )
    )
    assert scan_fractions and max(scan_fractions) < 0.3


def test_apply_requires_initialized_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="booked lines"):
        Baskets(spark, str(tmp_path)).apply(make_df(spark, [], DELIVERY))


def test_apply_rejects_mismatched_table_type(spark, small_ledger, tmp_path):
    MonthlyMetrics(spark, str(tmp_path)).initialize(small_ledger)
    with pytest.raises(ValueError, match="another kind"):
        CleanLines(spark, str(tmp_path)).apply(
            make_df(spark, [(1, at("2012-01-01"), *make_line())], DELIVERY)
        )


def test_split_by_arrival_uses_delivery_id_when_timestamps_tie(spark):
    deliveries = make_df(
        spark, [(i, at("2012-01-01"), *make_line()) for i in range(4)], DELIVERY
    )
    assert [
        collect_sorted(batch, "delivery_id")
        for batch in split_by_arrival(deliveries, 2)
    ] == [[(0,), (1,)], [(2,), (3,)]]


def test_query_resumes_from_existing_output(spark, sample_dir, tmp_path):
    for _ in range(2):
        monthly_metrics = refresh_monthly_figures(
            spark, sample_dir, output=str(tmp_path)
        )
    assert_rows(MonthlyMetrics(spark, str(tmp_path)).read(), monthly_metrics)
    assert_matches_sql(
        monthly_metrics, deliveries_sql.REFRESH_MONTHLY_FIGURES, sample_dir
    )


def test_split_by_arrival_returns_ordered_non_overlapping_batches(spark, awkward_dir):
    deliveries = LINE_DELIVERIES.read(spark, awkward_dir)
    batches = split_by_arrival(deliveries, 3)
    bounds = [
        bound
        for batch in batches
        for bound in batch.agg(F.min("received_at"), F.max("received_at")).first()
    ]
    assert bounds == sorted(set(bounds))
    assert_rows(union_all(batches), deliveries)
