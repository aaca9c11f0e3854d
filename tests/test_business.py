from datetime import date

import numpy as np
import pytest

from tests.support import (
    make_df,
    make_line,
    get_physical_plan,
    sample_data_dir,
    collect_sorted,
)
from tillroll.jobs.business_report import write_business_report
from tillroll.operators import customers, products, sales
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import business as queries
from tillroll.schemas import RAW_LINE


def test_report_overwrites_previous_output_with_expected_values(
    spark, small_ledger, tmp_path
):
    write_business_report(
        clean_lines(make_df(spark, [make_line(country="gone")], RAW_LINE)),
        str(tmp_path),
    )
    write_business_report(clean_lines(small_ledger), str(tmp_path))

    september, october, november = (date(2011, month, 1) for month in (9, 10, 11))
    assert {
        path.name: collect_sorted(spark.read.parquet(str(path)))
        for path in tmp_path.iterdir()
    } == {
        "monthly_sales": [(september, 9), (october, 5), (november, 2.5)],
        "weekly_sales": [
            (date(2011, 8, 29), 6),
            (date(2011, 9, 5), 3),
            (date(2011, 9, 26), 8),
            (date(2011, 10, 10), -3),
            (date(2011, 11, 14), 2.5),
        ],
        "monthly_return_rate": [
            (september, 6, 1, 100 / 6),
            (october, 2, 1, 50),
            (november, 1, 0, 0),
        ],
        "country_return_rate": [("FR", 3, 1, 100 / 3, 1), ("UK", 6, 1, 100 / 6, 2)],
        "top_sold_products": [
            ("(No description)", 1, 3),
            ("Jar", 10, 1),
            ("Mug", 7, 2),
        ],
        "top_returned_products": [("Mug", -3, 1)],
        "monetary_segments": [("High", 1), ("Low", 1), ("Medium", 1)],
        "customers": [
            ("1", 51, 3, 14, "High"),
            ("2", 42, 3, 0, "Low"),
            ("Anonymous", 1, 1, 2.5, "Medium"),
        ],
    }


def test_period_extremes_includes_all_tied_months(spark):
    rows = [
        make_line(time="2011-01-05", price="0.1"),
        make_line(time="2011-01-06", price="0.2"),
        make_line("C1", time="2011-02-05", price="0.3"),
    ]
    extremes = sales.period_extremes(
        sales.line_metrics(clean_lines(make_df(spark, rows, RAW_LINE)))
    )
    assert collect_sorted(extremes) == [
        ("highest_return_rate", date(2011, 2, 1), 100),
        ("lowest_return_rate", date(2011, 1, 1), 0),
        ("peak_sales", date(2011, 1, 1), 0.3),
        ("peak_sales", date(2011, 2, 1), 0.3),
    ]


def test_product_overlap_depends_on_top_n(small_ledger):
    totals = products.product_totals(clean_lines(small_ledger))
    assert collect_sorted(products.top_overlap(totals, 1)) == []
    assert collect_sorted(products.top_overlap(totals, 2)) == [("Mug", 7, -3, 2, 1)]


def test_customers_with_equal_spend_share_segment_even_if_another_is_empty(spark):
    rows = [
        make_line(customer=str(index), quantity=spend, price="1")
        for index, spend in enumerate([-1, 5, 5, 5, 5, 9])
    ]
    segmented = customers.with_segment(
        customers.customer_totals(clean_lines(make_df(spark, rows, RAW_LINE)))
    )
    assert collect_sorted(segmented.groupBy("segment").count()) == [
        ("High", 1),
        ("Low", 5),
    ]


def test_rfm_summary_thresholds_are_exclusive(spark):
    rows = [
        ("a", 300, 1, 4000.0),
        ("b", 301, 2, 4000.001),
        ("c", None, 3, -1.0),
        ("d", 1, 0, 0.0),
    ]
    rfm = make_df(
        spark,
        rows,
        "customer_id string, recency_days long, frequency long, monetary double",
    )
    assert collect_sorted(customers.rfm_summary(rfm)) == [(4, 300, 1.5, 2000, 1, 2, 1)]


@pytest.mark.parametrize("data", ["awkward", "sf0.001", "sf0.1"])
def test_approx_segment_cutoffs_are_close_to_tertiles(spark, awkward_dir, data):
    rows = queries.approx_monetary_segments(
        spark, awkward_dir if data == "awkward" else sample_data_dir(data)
    ).collect()
    ((low_cut, high_cut),) = {(row.low_cut, row.high_cut) for row in rows}
    spend = np.sort([row.monetary for row in rows])
    ranks = np.arange(1, len(rows) + 1)
    for cutoff, quantile in ((low_cut, 1 / 3), (high_cut, 2 / 3)):
        assert cutoff in spend[abs(ranks - quantile * len(rows)) <= len(rows) / 200 + 1]
    for row in rows:
        assert (
            row.segment
            == ["Low", "Medium", "High"][
                (row.monetary > low_cut) + (row.monetary > high_cut)
            ]
        )


def test_approx_segments_are_empty_for_empty_input(spark, empty_dir):
    assert queries.approx_monetary_segments(spark, empty_dir).isEmpty()


def test_monthly_sales_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(queries.monthly_sales(spark, sample_dir))
    assert (
        "ReadSchema: struct<quantity:bigint,invoice_date:timestamp_ntz,unit_price:decimal(12,3)>"
        in plan
    )
    assert "GreaterThan(unit_price,0.000)" in plan
