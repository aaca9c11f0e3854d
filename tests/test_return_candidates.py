"""Check that sales with no possible matching return are filtered at scan time, regardless of the number of returns."""

import random
from datetime import datetime, timedelta
from unittest import mock

import pytest

from tests.support import (
    make_df,
    make_line,
    get_physical_plan,
    settings,
    collect_sorted,
)
from tillroll.operators import returns
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.joins import BROADCAST_LIMIT_SETTING
from tillroll.schemas import RAW_LINE


def test_candidate_sales_are_prefiltered_without_shuffle_join(spark):
    sales = [make_line(str(i), code=str(i)) for i in range(3000)]
    credits = [
        make_line("C1", code=str(i), time="2011-01-04 10:00") for i in range(300)
    ]
    with (
        settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}),
        mock.patch.object(
            returns, "returned_sales", wraps=returns.returned_sales
        ) as returned_sales_spy,
    ):
        returns.label_returned_within(
            clean_lines(make_df(spark, sales + credits, RAW_LINE))
        )
    candidates = returned_sales_spy.call_args.args[0]
    candidate_ids = [
        int(invoice_no) for (invoice_no,) in collect_sorted(candidates, "invoice_no")
    ]
    assert set(candidate_ids) >= set(range(300)) and len(candidate_ids) < 330
    assert "SortMergeJoin" not in get_physical_plan(candidates)


@pytest.mark.parametrize("horizon", [0, 30])
def test_labels_are_exact_when_prefilter_is_saturated(spark, large_data_plans, horizon):
    rng = random.Random(3)
    return_window = timedelta(days=horizon)

    def generate_events(count):
        start = datetime(2011, 1, 1)
        return [
            (str(rng.randrange(200)), start + timedelta(hours=12 * rng.randrange(300)))
            for _ in range(count)
        ]

    sales = generate_events(600)
    credits = generate_events(300)
    rows = [
        make_line(str(i), code, time=str(time)) for i, (code, time) in enumerate(sales)
    ]
    rows += [make_line("C1", code, time=str(time)) for code, time in credits]
    max_event_time = max(time for _, time in sales + credits)

    def get_expected_label(code, time):
        is_returned = any(
            code == return_code and time < return_time <= time + return_window
            for return_code, return_time in credits
        )
        return int(is_returned) if time + return_window <= max_event_time else None

    labels = returns.label_returned_within(
        clean_lines(make_df(spark, rows, RAW_LINE)), horizon
    )
    assert dict(collect_sorted(labels, "invoice_no", "label")) == {
        str(i): get_expected_label(*sale) for i, sale in enumerate(sales)
    }
