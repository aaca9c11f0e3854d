import logging
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import support
from tests.support import (
    assert_rows,
    at,
    make_df,
    make_line,
    get_physical_plan,
    collect_sorted,
)
from tillroll.jobs.dataset import write_model_dataset
from tillroll.operators import baskets, features, history, returns
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import orders as queries
from tillroll.plans.inputs import load_clean_ledger
from tillroll.schemas import BASKET_KEYS, CLEAN_LINE, RAW_LINE
from tillroll.sources import sinks


def make_clean_lines(spark, *rows):
    return clean_lines(make_df(spark, rows, RAW_LINE))


def test_order_features_match_hand_computed_values(small_ledger):
    orders = features.order_features(clean_lines(small_ledger))
    assert_rows(
        orders.select(
            "invoice_no",
            "basket_size",
            "total_value",
            "cheap_item_share",
            "diversity",
            "weekday",
        ),
        [
            ("1001", 8, 7.0, 1 / 3, 0.25, 3),
            ("C1002", -2, -1.0, 1.0, 0.5, 4),
            ("1003", 4, 8.0, 0.0, 0.25, 5),
            ("1004", 1, 3.0, 0.0, 1.0, 5),
            ("1005", 0, 0.0, 0.0, None, 5),
            ("C1006", -1, -3.0, 0.0, 1.0, 0),
            ("1007", 5, 2.5, 1.0, 0.2, 6),
        ],
    )
    # The non-null gaps are 0, 0, 28 and 30 days, so recency for first orders is imputed with the median, 14.
    split = features.split_name(features.DEFAULT_CUTOFF)
    assert_rows(
        orders.select(
            "invoice_no", "past_orders", "past_returns", "return_rate", "recency", split
        ),
        [
            ("1001", 0, 0, None, 14.0, "train"),
            ("C1002", 1, 0, 0.0, 0.0, "train"),
            ("1003", 2, 1, 0.5, 28.0, "test"),
            ("1004", 0, 0, None, 14.0, "train"),
            ("1005", 1, 0, 0.0, 0.0, "train"),
            ("C1006", 2, 0, 0.0, 30.0, "test"),
            ("1007", 0, 0, None, 14.0, "test"),
        ],
    )


orders_strategy = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "10", "C1", "C2"]),
        st.sampled_from(["7", "7", "7", "8"]),
        st.sampled_from(["UK", "FR"]),
        st.none()
        | st.sampled_from([0, 0, 23, 24, 49]).map(
            lambda h: at("2011-03-26 01:30") + timedelta(hours=h)
        ),
    ),
    unique_by=lambda order: order[:3],
    max_size=15,
)


@given(orders_strategy)
@settings(max_examples=8, deadline=None, database=None)
def test_history_and_gaps_match_brute_force_reference(spark, orders):
    def sort_key(order):
        invoice, _, country, time = order
        return time or datetime.max, invoice, country

    expected = []
    for order in orders:
        prior_orders = sorted(
            (o for o in orders if o[1] == order[1] and sort_key(o) < sort_key(order)),
            key=sort_key,
        )
        gap = (
            (order[3] - prior_orders[-1][3]).days if prior_orders and order[3] else None
        )
        expected.append(
            (
                *order[:3],
                gap,
                len(prior_orders),
                sum(o[0].startswith("C") for o in prior_orders),
            )
        )

    headers = make_df(
        spark,
        orders,
        "invoice_no string, customer_id string, country string, invoice_date timestamp_ntz",
    )
    headers = headers.withColumn("is_return", col("invoice_no").startswith("C"))
    with support.settings(spark, support.LARGE_DATA_CONF):
        full_history = history.with_history(headers)
        assert_rows(
            full_history.select(
                *BASKET_KEYS, "gap_days", "past_orders", "past_returns"
            ),
            expected,
        )
        uk_gaps = history.with_gaps(
            headers.filter("country = 'UK'"), headers.filter("country != 'UK'")
        )
        assert_rows(
            uk_gaps.select(*BASKET_KEYS, "gap_days"),
            [row[:4] for row in expected if row[2] == "UK"],
        )


def test_returns_carry_over_only_from_preceding_customer(small_ledger):
    customer_history = history.with_history(
        baskets.basket_headers(clean_lines(small_ledger))
    )
    past_returns = dict(
        collect_sorted(
            history.with_carried_over_returns(customer_history),
            "invoice_no",
            "past_returns",
        )
    )
    assert past_returns == {
        "1001": 0,
        "C1002": 0,
        "1003": 1,
        "1004": 1,
        "1005": 0,
        "C1006": 0,
        "1007": 1,
    }


def test_undated_first_order_has_null_recency_and_goes_to_test_split(spark):
    train, test = features.split_by_time(
        features.order_features(make_clean_lines(spark, make_line(time=None)))
    )
    assert train.isEmpty()
    assert collect_sorted(test, "month", "is_weekend", "recency") == [(None, 0, None)]


def test_null_price_is_excluded_from_cheap_count_and_average(spark):
    lines = make_df(
        spark,
        [(*make_line(price=price), None, None) for price in ("0.5", None)],
        CLEAN_LINE,
    )
    basket = baskets.aggregate_baskets(lines)
    assert collect_sorted(
        basket, "avg_price", "cheap_item_share", "total_value", "is_return"
    ) == [(0.5, 0.5, 0, False)]


def test_average_price_has_no_floating_point_drift(spark):
    lines = make_clean_lines(
        spark, make_line("1", price="1.1"), *[make_line("2", price="1.1")] * 3
    )
    assert collect_sorted(baskets.aggregate_baskets(lines), "avg_price") == [
        (1.1,),
        (1.1,),
    ]


def test_skewed_invoice_is_sharded_with_exact_counts(spark, either_plan):
    skewed_rows = [
        make_line("1", code=f"P{i % 700}", country=country)
        for i in range(2000)
        for country in ("UK", "FR")
    ]
    lines = make_clean_lines(
        spark, *skewed_rows, make_line("1", code=None), make_line("2"), make_line("2")
    )
    totals = baskets.basket_totals(lines, lines_per_shard=20)
    assert "shards" in get_physical_plan(totals)
    assert collect_sorted(
        totals, "invoice_no", "country", "basket_size", "unique_products"
    ) == [
        ("1", "FR", 2000, 700),
        ("1", "UK", 2001, 700),
        ("2", "UK", 2, 1),
    ]


def test_unskewed_basket_aggregation_shuffles_once_and_prunes_description(
    spark, sample_dir
):
    plan = get_physical_plan(queries.aggregate_baskets(spark, sample_dir))
    assert plan.count("hashpartitioning") == 1
    assert "GreaterThan(unit_price,0.000)" in plan
    assert "description" not in plan


def test_return_label_at_horizon_boundaries(spark):
    lines = make_clean_lines(
        spark,
        make_line("same minute", time="2011-02-01 10:00"),
        make_line("just before", time="2011-02-01 09:59"),
        make_line("30 days before", time="2011-01-02 10:00"),
        make_line("a minute too early", time="2011-01-02 09:59"),
        make_line("other product", code="a", time="2011-01-31 10:00"),
        make_line("other customer", customer="2", time="2011-01-31 10:00"),
        make_line("anonymous", customer=None, time="2011-01-31 10:00"),
        make_line("undated", time=None),
        make_line("C1", time="2011-02-01 10:00", country=None),
        make_line("just settled", code="B", time="2011-03-02 10:00"),
        make_line("not settled", time="2011-03-02 10:01"),
        make_line("C2", time="2011-04-01 10:00"),
    )
    assert dict(
        collect_sorted(returns.label_returned_within(lines), "invoice_no", "label")
    ) == {
        "same minute": 0,
        "just before": 1,
        "30 days before": 1,
        "a minute too early": 0,
        "other product": 0,
        "other customer": 0,
        "undated": None,
        "just settled": 0,
        "not settled": None,
    }


def test_each_return_line_matches_latest_strictly_earlier_sale(spark):
    lines = make_clean_lines(
        spark,
        make_line("1", time="2011-01-01 10:00"),
        make_line("9", time="2011-01-05 23:00"),
        make_line("10", time="2011-01-05 23:00"),
        make_line("11", time="2011-01-07 01:00"),
        *[make_line("C1", time="2011-01-07 01:00")] * 2,
        make_line("C2", time=None),
    )
    matched = returns.match_returns_to_sales(lines)
    assert collect_sorted(
        matched, "invoice_no", "sale_invoice_no", "sale_date", "delay_days"
    ) == [
        *[("C1", "10", at("2011-01-05 23:00"), 1)] * 2,
        ("C2", None, None, None),
    ]


def test_model_dataset_separates_keys_and_label_from_features(
    spark, small_ledger, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tillroll")
    clean_path = str(tmp_path / "clean")
    output = str(tmp_path / "dataset")
    with pytest.raises(FileNotFoundError):
        write_model_dataset(spark, clean_path, output)
    sinks.export_lines(clean_lines(small_ledger), clean_path)

    dataset = write_model_dataset(spark, clean_path, output, at("2011-09-10").date())

    assert dataset.train.columns == ["invoice_no", "customer_id", "label", "features"]
    assert tuple(dataset.test.select("features.*").columns) == features.MODEL_FEATURES
    assert collect_sorted(dataset.train, "invoice_no", "label") == [
        ("1001", 0),
        ("C1002", 1),
    ]
    balance = spark.read.parquet(f"{output}/class_balance").filter(
        col("split") != "all"
    )
    assert collect_sorted(balance) == [
        ("test", 0, 4, 0.8),
        ("test", 1, 1, 0.2),
        ("train", 0, 1, 0.5),
        ("train", 1, 1, 0.5),
    ]
    assert "shapes: dataset=test, row_count=5, column_count=15" in caplog.messages
    assert "class_balance: split=test, label=1, baskets=1, share=0.2" in caplog.messages


def test_segmented_history_matches_unsegmented_history(spark, awkward_dir):
    lines = load_clean_ledger(spark, awkward_dir)
    headers = baskets.basket_headers(lines)
    with support.settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        segmented = history.checkpointed_history(headers, lines, lines_per_stretch=10)
    assert "Join" in get_physical_plan(segmented)
    assert_rows(segmented, history.with_history(headers))
