"""Check that streaming scoring aggregates ledger lines into baskets once, for the model and all of its state tables."""

from unittest import mock

from tests.support import SMALL_TREE_SETTINGS, assert_rows
from tillroll.incremental.orders import BasketScores
from tillroll.operators import baskets
from tillroll.plans import deliveries
from tillroll.plans.inputs import load_clean_ledger
from tillroll.sources.store import TableStore


def test_streaming_scoring_aggregates_ledger_once(spark, awkward_dir):
    with (
        mock.patch.object(
            baskets, "_line_totals", wraps=baskets._line_totals
        ) as line_totals_spy,
        mock.patch.object(
            TableStore, "commit", autospec=True, side_effect=TableStore.commit
        ) as commit_spy,
        mock.patch.object(BasketScores, "apply"),
    ):
        deliveries.stream_score_baskets(
            spark, awkward_dir, settings=SMALL_TREE_SETTINGS
        )
    assert line_totals_spy.call_count == 1

    tables = commit_spy.call_args.kwargs
    lines = load_clean_ledger(spark, awkward_dir)
    assert not set(tables["times"].inputFiles()) & set(lines.inputFiles())
    assert_rows(tables["totals"], baskets.basket_totals(lines))
    assert_rows(tables["times"], baskets.basket_headers(lines).drop("is_return"))
