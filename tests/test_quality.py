import sys
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.awkward_data import BOM
from tests.support import (
    assert_rows,
    at,
    connect_duckdb,
    make_df,
    sample_data_dir,
    collect_sorted,
)
from tillroll.functions.numbers import format_percent
from tillroll.functions.text import is_blank
from tillroll.jobs.cleaning import clean_files
from tillroll.jobs.quality_report import write_quality_report
from tillroll.operators import quality, sketches
from tillroll.operators.cleaning import clean_lines, find_dropped_keys
from tillroll.plans import quality as queries
from tillroll.plans.inputs import load_clean_ledger


def test_cleaning_drops_only_invalid_prices_and_fills_missing_values(small_ledger):
    clean_df = clean_lines(small_ledger)
    assert collect_sorted(
        clean_df, "invoice_no", "description", "customer_id", "is_return", "total_price"
    ) == [
        ("1001", "Jar", "1", False, 3),
        ("1001", "Jar", "1", False, 3),
        ("1001", "Mug", "1", False, 1),
        ("1003", "Jar", "1", False, 8),
        ("1004", "(No description)", "2", False, 3),
        ("1005", "(No description)", "2", False, 0),
        ("1007", "Mug", "Anonymous", False, Decimal("2.5")),
        ("C1002", "Mug", "1", True, -1),
        ("C1006", "Mug", "2", True, -3),
    ]
    assert_rows(clean_lines(clean_df), clean_df)
    assert_rows(
        clean_lines(small_ledger, keep_anonymous=False),
        clean_df.filter("invoice_no != '1007'"),
    )


def test_finds_keys_with_no_lines_after_cleaning(small_ledger):
    assert collect_sorted(find_dropped_keys(small_ledger), "kind", "key_value") == [
        ("customer", "3"),
        ("invoice", "1008"),
        ("invoice", "1009"),
        ("product", "D"),
        ("product", "E"),
    ]


def test_is_blank_matches_python_strip(spark):
    characters = [chr(code) for code in range(0x3100)] + [BOM, chr(sys.maxunicode)]
    df = make_df(spark, [(character,) for character in characters], "text string")
    assert collect_sorted(df.filter(is_blank(col("text")))) == [
        (c,) for c in characters if not c.strip()
    ]


def test_metrics_handle_missing_and_untyped_columns(spark):
    df = make_df(
        spark,
        [("2011-01-03 10:00:00", -1), ("never", 0)],
        "InvoiceDate string, Quantity int",
    )
    assert collect_sorted(quality.quality_metrics(df)) == [
        (1, "rows", 2, None),
        (2, "cols", 2, None),
        (3, "date_min", None, at("2011-01-03 10:00")),
        (4, "date_max", None, at("2011-01-03 10:00")),
        (5, "unique_customers", None, None),
        (6, "unique_products", None, None),
        (7, "unique_invoices", None, None),
        (9, "qty_negative_cnt", 1, None),
        (10, "qty_zero_cnt", 1, None),
    ]


def test_format_percent_rounds_half_even_to_two_decimals(spark):
    expected = {
        7.5: "7.50%",
        0.0: "0.00%",
        0.125: "0.12%",
        0.375: "0.38%",
        100.0: "100.00%",
        None: None,
    }
    df = make_df(spark, [(value,) for value in expected], "value double")
    assert dict(df.select("value", format_percent(col("value"))).collect()) == expected


def test_report_profiles_both_inputs_and_writes_comparison(
    spark, small_ledger, tmp_path
):
    raw_path = str(tmp_path / "raw.parquet")
    report_dir = tmp_path / "new" / "report"
    small_ledger.write.parquet(raw_path)
    clean_path = clean_files(spark, raw_path, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="clean lines"):
        write_quality_report(spark, raw_path, str(tmp_path / "absent"), str(report_dir))
    assert not report_dir.exists()

    write_quality_report(spark, clean_path, clean_path, str(report_dir))
    comparison_df = write_quality_report(spark, raw_path, clean_path, str(report_dir))

    (csv_path,) = (report_dir / "quality_comparison").glob("*.csv")
    assert csv_path.read_text(encoding="utf-8").splitlines() == [
        BOM + "metric,raw,clean,delta",
        "rows,11,9,-2",
        "cols,8,10,2",
        "date_min,2011-09-01 23:00:00,2011-09-01 23:00:00,0",
        "date_max,2011-11-20 12:00:00,2011-11-20 12:00:00,0",
        "unique_customers,3,3,0",
        "unique_products,4,2,-2",
        "unique_invoices,9,7,-2",
        "credit_invoices_cnt,2,2,0",
        "qty_negative_cnt,3,2,-1",
        "qty_zero_cnt,1,1,0",
        "unitprice_le0_cnt,2,0,-2",
        "desc_missing_cnt,2,0,-2",
        "desc_blank_cnt,3,0,-3",
        "customerid_missing_cnt,2,0,-2",
        f"customerid_missing_pct,{200 / 11},0.0,{-200 / 11}",
        "isreturn_true_cnt,,2,",
        f"isreturn_true_pct,,{200 / 9},",
        "totalprice_negative_cnt,,2,",
        "totalprice_zero_cnt,,1,",
    ]
    percentages = collect_sorted(
        comparison_df.dropna(subset="clean_shown"), "raw_shown", "clean_shown"
    )
    assert percentages == [("18.18%", "0.00%"), (None, "22.22%")]
    row_counts = {
        "raw_preview": 5,
        "clean_preview": 5,
        "columns": 18,
        "numeric_summary": 7,
        "keys_and_dates": 5,
    }
    assert {
        name: spark.read.parquet(str(report_dir / name)).count() for name in row_counts
    } == row_counts


@pytest.fixture(params=["large sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return {
        "large sample": sample_data_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_key_counts_are_within_five_percent(spark, data_dir):
    count_exprs = "count(*), count(DISTINCT customer_id), count(DISTINCT stock_code), count(DISTINCT invoice_no)"
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated'), {count_exprs} FROM invoice_lines GROUP BY 1
            UNION ALL SELECT 'all', {count_exprs} FROM invoice_lines ORDER BY 1"""
    )
    for estimate, expected in zip(
        collect_sorted(queries.approx_key_counts(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_key_counts_ignore_duplicates_and_row_order(spark):
    keys = {
        name: col("id").cast("string")
        for name in ("customer_id", "stock_code", "invoice_no")
    }
    lines = spark.range(100_000, numPartitions=1).withColumns(
        {**keys, "invoice_date": lit(None)}
    )
    baseline_counts = sketches.approx_key_counts(lines)
    counts_with_duplicates = sketches.approx_key_counts(
        lines.union(lines).repartition(7)
    )
    assert_rows(
        baseline_counts.drop("line_count"), counts_with_duplicates.drop("line_count")
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    summaries = queries.approx_line_quartiles(spark, data_dir).collect()
    assert [summary.column_name for summary in summaries] == [
        "quantity",
        "unit_price",
        "total_price",
    ]
    for name, count, min_value, *quartiles, max_value in summaries:
        values_df = (
            load_clean_ledger(spark, data_dir).select(col(name).cast("double")).dropna()
        )
        values = np.sort(values_df.toArrow()[0].to_numpy())
        assert count == len(values)
        if count == 0:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values[0], values[-1])
        ranks = np.arange(1, count + 1)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                quartile in values[abs(ranks - probability * count) <= count / 1000 + 1]
            )
