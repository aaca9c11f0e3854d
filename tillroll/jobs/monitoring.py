"""Feature drift monitoring job, which indicates when a model needs retraining."""

from datetime import date

from pyspark.sql import DataFrame

from tillroll.operators.baskets import CHEAP_BELOW
from tillroll.operators.drift import feature_drift
from tillroll.operators.features import DEFAULT_CUTOFF, order_features
from tillroll.sources import sinks


def write_drift_report(
    lines: DataFrame,
    report_path: str,
    cutoff: date = DEFAULT_CUTOFF,
    cheap_below: float = CHEAP_BELOW,
) -> DataFrame:
    """Write and return monthly feature drift from the cutoff onwards, using earlier orders as the baseline."""
    return sinks.write_table(
        feature_drift(order_features(lines, cheap_below), cutoff), report_path
    )
