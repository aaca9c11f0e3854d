"""Encoding of basket features into the feature vector used by Spark's tree models."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.joins import Lookup
from tillroll.operators.windows import with_rank

# Spark's tree models don't accept nulls. Nullable features are never negative, so a split can isolate this sentinel.
MISSING = -1.0


class FeatureEncoder:
    """Holds the ordered feature names and a lookup from each ``country`` in the training ``baskets`` to its ``code``.

    Only countries unseen in training are remapped, to the most frequent country. A separate category with no training
    rows would not be neutral: Spark sends such a category to the same side of every split on country.
    """

    def __init__(self, features: Sequence[str], countries: DataFrame) -> None:
        self.features = list(features)
        self._codes = Lookup(
            countries.toDF("country", "_code", "_baskets"), ["country"]
        )
        self.categories, self.baskets = self._codes.table.agg(
            count("*"), sum_or_zero("_baskets")
        ).first()

    @classmethod
    def fit(cls, baskets: DataFrame, features: Sequence[str]) -> "FeatureEncoder":
        """Index the countries in the training baskets from 0, by descending frequency."""
        ranked = with_rank(
            baskets.groupBy("country").count(), [desc("count"), "country"]
        )
        return cls(features, ranked.select("country", col("place") - 1, "count"))

    def countries(self) -> DataFrame:
        """Return the lookup table of ``country``, ``code`` and ``baskets``."""
        return self._codes.table.toDF("country", "code", "baskets")

    def encode(self, baskets: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        input_cols = [f"_{name}" for name in self.features]
        numeric_df = self._codes.join(baskets, "left").select(
            *baskets.columns, *map(self._number, self.features)
        )
        return (
            VectorAssembler(inputCols=input_cols, outputCol="features")
            .transform(numeric_df)
            .drop(*input_cols)
        )

    def _number(self, name: str) -> Column:
        if name != "country":
            return coalesce(col(name).cast("double"), lit(MISSING)).alias(f"_{name}")
        nominal_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(self.categories, 1)}
        }
        return (
            coalesce("_code", lit(0))
            .cast("double")
            .alias(f"_{name}", metadata=nominal_metadata)
        )
