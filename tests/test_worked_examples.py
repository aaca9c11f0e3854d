"""Check queries on small tables against hand-calculated results."""

import math
from datetime import date

import pytest

from tests.support import assert_rows, at, make_line, collect_sorted, write_parquet
from tillroll.plans import business, evaluation, loading, orders, quality
from tillroll.sources.tables import (
    CLEAN_CSV_RECORDS,
    INVOICE_LINES,
    RAW_CSV_RECORDS,
    SCORED_ORDERS,
)

TIME_RANGE = (at("2011-09-01 23:00"), at("2011-11-20 12:00"))

SMALL_LEDGER_EXPECTED = {
    loading.return_marker_agreement: [
        (False, "positive", True, 6, 4),
        (False, "positive", False, 1, 1),
        (False, "zero", True, 1, 1),
        (False, "negative", False, 1, 1),
        (True, "negative", True, 2, 2),
    ],
    quality.monthly_quality_metrics: [
        ("2011-09", 7, 2, 3, 5, 1, 2, 1, 1, 2, 3, 1, 100 / 7),
        ("2011-10", 2, 2, 2, 2, 1, 1, 0, 0, 0, 0, 0, 0),
        ("2011-11", 1, 0, 1, 1, 0, 0, 0, 0, 0, 0, 1, 100),
        ("undated", 1, 1, 1, 1, 0, 0, 0, 1, 0, 0, 0, 0),
    ],
    quality.credit_invoice_share: [(9, 2, 200 / 9)],
    quality.keys_and_date_range: [
        ("raw", 3, 4, 9, *TIME_RANGE),
        ("clean", 3, 2, 7, *TIME_RANGE),
    ],
    orders.impute_recency: [
        ("1001", "1", "UK", None, 14, 0),
        ("C1002", "1", "UK", 0, 0, 0),
        ("1003", "1", "UK", 28, 28, 28),
        ("1004", "2", "FR", None, 14, 0),
        ("1005", "2", "FR", 0, 0, 0),
        ("C1006", "2", "FR", 30, 30, 30),
        ("1007", "Anonymous", "UK", None, 14, 0),
    ],
    orders.dataset_shapes: [
        ("raw", 11, 8),
        ("clean", 9, 10),
        ("baskets", 7, 25),
        ("features", 7, 15),
        ("train", 4, 15),
        ("test", 3, 15),
    ],
    orders.basket_calendar_and_magnitude: [
        ("1001", "1", "UK", 9, 3, 23, 0, 3, 8, 7, 0.25),
        ("C1002", "1", "UK", 9, 4, 1, 0, 3, 2, 1, 0.5),
        ("1003", "1", "UK", 10, 5, 0, 1, 4, 4, 8, 0.25),
        ("1004", "2", "FR", 9, 5, 10, 1, 3, 1, 3, 1),
        ("1005", "2", "FR", 9, 5, 10, 1, 3, 0, 0, None),
        ("C1006", "2", "FR", 10, 0, 10, 0, 4, 1, 3, 1),
        ("1007", "Anonymous", "UK", 11, 6, 12, 1, 4, 5, 2.5, 0.2),
    ],
    orders.return_delay_profile: [(0, 1, 0.5), (30, 1, 1)],
    business.product_return_exposure: [
        ("A", 8, -3, 6.5, -4, 3 / 8),
        ("B", 10, 0, 14, 0, 0),
    ],
    business.segment_return_profile: [
        ("Low", 1, 0, 0, 0, 3, 100 / 3),
        ("Medium", 1, 2.5, 2.5, 2.5, 1, 0),
        ("High", 1, 14, 14, 14, 5, 20),
    ],
    business.order_frequency_profile: [(1, 1, 2.5), (3, 2, 14)],
    business.customer_cohort_retention: [
        (date(2011, 9, 1), 0, 2, 2, 1, 9),
        (date(2011, 9, 1), 1, 2, 1, 0.5, 5),
    ],
}


def write_data_dir(data_dir, table, rows):
    write_parquet(table.path(str(data_dir)), rows, table.schema)
    return str(data_dir)


def csv_records(**files):
    return [
        (name, i, record)
        for name, records in files.items()
        for i, record in enumerate(records)
    ]


@pytest.fixture
def ledger_dir(small_ledger, tmp_path):
    return write_data_dir(tmp_path, INVOICE_LINES, small_ledger.collect())


@pytest.mark.parametrize("query", SMALL_LEDGER_EXPECTED)
def test_query_returns_expected_rows_on_small_ledger(spark, ledger_dir, query):
    assert_rows(query(spark, ledger_dir), SMALL_LEDGER_EXPECTED[query])


def test_only_zero_quantity_basket_has_null_feature(spark, ledger_dir):
    profile = {
        row[:2]: row[2:]
        for row in orders.model_feature_profile(spark, ledger_dir).collect()
    }
    assert profile.pop(("train", "diversity")) == ("double", 3, 1)
    assert profile["test", "country"] == ("string", 3, 0) and profile[
        "train", "hour"
    ] == ("int", 4, 0)
    assert (
        sorted(stats[1:] for stats in profile.values()) == [(3, 0)] * 15 + [(4, 0)] * 14
    )


def test_drift_for_categorical_numeric_and_nullable_features(spark, ledger_dir):
    october = date(2011, 10, 1)
    november = date(2011, 11, 1)
    assert_rows(
        orders.feature_drift_report(spark, ledger_dir).filter(
            "feature IN ('country', 'hour', 'diversity')"
        ),
        [
            (october, "country", 4, 0, 2, 0, 0),
            (november, "country", 4, 0, 1, 0, 0.5),
            (october, "hour", 4, 0, 2, 0, 0.5),
            (november, "hour", 4, 0, 1, 0, 0.75),
            (october, "diversity", 3, 1, 2, 0, 1 / 6),
            (november, "diversity", 3, 1, 1, 0, 1),
        ],
    )


def test_countries_are_encoded_in_code_point_order(spark, tmp_path):
    baskets = [
        ("1", "UK", "2011-09-30"),
        ("2", "uk", None),
        ("3", "FR", "2011-10-01"),
        ("4", "UK", None),
    ]
    rows = [
        make_line(invoice, country=country, time=time)
        for invoice, country, time in baskets
    ]
    encoded_df = orders.encode_country(
        spark, write_data_dir(tmp_path, INVOICE_LINES, rows)
    )
    assert collect_sorted(
        encoded_df, "invoice_no", "country_code", "seen_in_train"
    ) == [
        ("1", 1, True),
        ("2", 2, False),
        ("3", 0, False),
        ("4", 1, True),
    ]


def test_credit_note_cancels_latest_matching_sale(spark, tmp_path):
    def make_basket(invoice, day, *quantities, **overrides):
        items = zip("BAA", quantities, strict=False)
        return [
            make_line(invoice, code, quantity, f"2011-01-{day:02d}", **overrides)
            for code, quantity in items
        ]

    rows = [
        *make_basket("1", 1, 2, 5),
        *make_basket("3", 2, 2, 5),
        *make_basket("2", 2, 2, 1, 4),
        *make_basket("4", 3, 2, 5, price="3"),
        *make_basket("5", 3, 2, 5, None),
        *make_basket("6", 3, 2, 5, country="FR"),
        *make_basket("C7", 3, -2),
        *make_basket("C9", 4, -2, -6, 1),
        *make_basket("C8", 5, -2, -5),
    ]
    cancelled = orders.cancelled_orders(
        spark, write_data_dir(tmp_path, INVOICE_LINES, rows)
    )
    assert_rows(
        cancelled, [("2", "1", "UK", at("2011-01-02"), 7, 14, "C9", at("2011-01-04"))]
    )


def test_validation_counts_violations_per_cleaning_rule(spark, tmp_path):
    header = "InvoiceNo,Description,Quantity,UnitPrice,CustomerID,IsReturn,TotalPrice"
    # The rule violations in these records are synthetic.
    records = csv_records(
        good=[header, "C1,Mug,-2,1.5,7,True,-3", "2,Mug,,1,7,False,"],
        bad=[
            header,
            "1, ,2,0,7,False,0",
            "C2,Mug,2,1,,False,2",
            "3,Mug,2,1,7,False,3",
            "4,Mug,2,1,7,False,2",
        ],
    )
    validation_df = loading.validate_clean_csv(
        spark, write_data_dir(tmp_path, CLEAN_CSV_RECORDS, records)
    )
    assert collect_sorted(validation_df) == [
        ("bad", 4, 1, 1, 1, 1, 1, 3, False),
        ("good", 2, 0, 0, 0, 0, 0, 0, True),
    ]


def test_per_file_metrics_depend_on_available_columns(spark, tmp_path):
    records = csv_records(
        narrow=["InvoiceNo,Quantity,Note", "C1,-2,x", "2,0", "2,many,y"]
    )
    metrics = quality.quality_metrics_per_file(
        spark, write_data_dir(tmp_path, RAW_CSV_RECORDS, records)
    )
    assert collect_sorted(metrics, "ordinal", "metric", "num_value") == [
        (1, "rows", 3),
        (2, "cols", 3),
        (5, "unique_customers", None),
        (6, "unique_products", None),
        (7, "unique_invoices", 2),
        (8, "credit_invoices_cnt", 1),
        (9, "qty_negative_cnt", 1),
        (10, "qty_zero_cnt", 1),
    ]


def test_evaluation_by_country_and_score_calibration(spark, tmp_path):
    scores = [
        ("UK", 1, 1.0),
        ("UK", 1, 0.5),
        ("UK", 0, 0.5),
        ("UK", 0, 0.0),
        ("FR", 0, 0.95),
        ("FR", 1, math.nan),
    ]
    data_dir = write_data_dir(
        tmp_path, SCORED_ORDERS, [(str(i), "7", *row) for i, row in enumerate(scores)]
    )
    assert_rows(
        evaluation.evaluation_by_country(spark, data_dir),
        [("UK", 4, 2, 3.5 / 4, 1, 0.5, 2 / 3), ("FR", 1, 0, None, 0, 0, 0)],
    )
    assert_rows(
        evaluation.score_calibration(spark, data_dir),
        [
            (-1, 1, 1, 1, None, None),
            (0, 1, 0, 0, 0, 0),
            (4, 2, 1, 0.5, 0.5, 0.25),
            (9, 2, 1, 0.5, 0.975, 0.95**2 / 2),
        ],
    )
