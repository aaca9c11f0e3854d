"""Check that the model reuses the median gap imputed in the order features, without a second pass over all baskets."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile

from tests.support import make_df, make_line
from tillroll.ml import experiments
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.features import order_features
from tillroll.schemas import RAW_LINE


@pytest.mark.parametrize(
    ("days", "median"), [([1, 3, 8], 3.5), ([1, 1], 0.0), ([1], None), ([], None)]
)
def test_median_gap_is_computed_once(spark, days, median):
    rows = [
        make_line(str(i), time=f"2011-01-{day:02} 10:00") for i, day in enumerate(days)
    ]
    with (
        mock.patch.object(F, "percentile", wraps=percentile) as percentile_spy,
        mock.patch.object(experiments, "train_model") as train_model_mock,
    ):
        experiments.train_return_model(
            order_features(clean_lines(make_df(spark, rows, RAW_LINE)))
        )
    assert train_model_mock.call_args.kwargs["usual_gap"] == median
    assert percentile_spy.call_count == 1
