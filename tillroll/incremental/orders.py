"""Incremental tables for baskets, customer histories and basket scores. Each batch writes only affected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillroll.incremental.base import IncrementalTable
from tillroll.ml.model import ReturnModel
from tillroll.operators import baskets
from tillroll.operators.features import with_features
from tillroll.operators.frames import empty_df, single_row_df, union_all
from tillroll.operators.history import HISTORY_COLUMNS, with_gaps, with_history
from tillroll.operators.joins import Lookup
from tillroll.runtime.scratch import materialize, write_and_reload
from tillroll.schemas import BASKET_KEYS
from tillroll.sources.store import INVOICE_RANGE, TableLayout

_CUSTOMER_LAYOUT = TableLayout(BASKET_KEYS, "customer_id")


class Baskets(IncrementalTable):
    """Basket totals, stored along with each basket's products to keep the distinct product count exact."""

    LAYOUTS = {
        "totals": TableLayout(BASKET_KEYS, INVOICE_RANGE),
        "products": TableLayout(locality=INVOICE_RANGE),
    }

    _cheap_below: float = baskets.CHEAP_BELOW

    def read(self) -> DataFrame:
        return baskets.summarise_totals(self._store.read("totals"))

    def _initial(self, lines: DataFrame) -> dict[str, DataFrame]:
        # Products are only used for lookups, so duplicates are harmless and deduplicating is not worth a shuffle.
        products = baskets.filter_product_lines(lines).select(baskets.PRODUCT_KEYS)
        return {"products": products, "totals": self._initial_totals(lines)}

    def _initial_totals(self, lines: DataFrame) -> DataFrame:
        return baskets.basket_totals(lines, self._cheap_below)

    def _changes(self, lines: DataFrame) -> dict[str, DataFrame]:
        affected_baskets = Lookup.of_keys(lines, BASKET_KEYS)
        batch_products = (
            baskets.filter_product_lines(lines).select(baskets.PRODUCT_KEYS).distinct()
        )
        existing_products = self._store.read("products", affected_baskets).distinct()
        new_products = materialize(
            batch_products.join(existing_products, baskets.PRODUCT_KEYS, "left_anti")
        )
        totals = baskets.partial_totals(
            lines, new_products, self._cheap_below
        ).unionByName(self._store.read("totals", affected_baskets))
        return {"products": new_products, "totals": baskets.merge_totals(totals)}


class OrderHistory(IncrementalTable):
    """Order history per customer. A backdated order affects all later orders, so those are also rewritten."""

    LAYOUTS = {"history": _CUSTOMER_LAYOUT}

    def read(self) -> DataFrame:
        return self._store.read("history").select(HISTORY_COLUMNS)

    def _initial(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {"history": with_history(baskets.basket_headers(lines))}

    def _changes(self, lines: DataFrame) -> dict[str, DataFrame]:
        affected_customers = Lookup.of_keys(
            baskets.filter_basket_lines(lines), ["customer_id"]
        )
        existing_history = self._store.read("history", affected_customers)
        updated_history = with_history(
            baskets.basket_headers(union_all([lines, existing_history]))
        )
        return {
            "history": updated_history.subtract(
                existing_history.select(updated_history.columns)
            )
        }


class BasketScores(Baskets):
    """The latest prediction for every basket that has a delivered line and is eligible for scoring.

    A basket is rescored when it gets new lines or when another basket of the same customer changes its recency.
    Other scores are not recomputed, so the table records its model ID and rejects a different model.

    Pass precomputed ``basket_totals`` of the booked lines as ``booked_totals`` to avoid aggregating those lines
    again. They must have been computed with the model's ``cheap_below``.
    """

    LAYOUTS = {**Baskets.LAYOUTS, "times": _CUSTOMER_LAYOUT, "scores": _CUSTOMER_LAYOUT}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: ReturnModel,
        booked_totals: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._model = model
        self._cheap_below = model.cheap_below
        self._booked_totals = booked_totals
        if self._store.has("scores") and not (
            self._store.has("model") and self._model_id() == model.trees.uid
        ):
            raise ValueError(
                f"{path} holds the scores of another model; start a new folder for this one"
            )

    def read(self) -> DataFrame:
        output_columns = [
            "abs_basket_size",
            "recency",
            "predicted_return",
            "prob_return",
        ]
        return self._store.read("scores").select(*BASKET_KEYS, *output_columns)

    def _initial(self, lines: DataFrame) -> dict[str, DataFrame]:
        tables = super()._initial(lines)
        empty_baskets = baskets.summarise_totals(
            empty_df(self._spark, tables["totals"].schema)
        )
        return {
            **tables,
            "times": tables["totals"].select(*BASKET_KEYS, "invoice_date"),
            "scores": self._score(
                empty_baskets.withColumn("gap_days", lit(None).cast("long"))
            ),
            "model": single_row_df(
                self._spark, lit(self._model.trees.uid).alias("uid")
            ),
        }

    def _initial_totals(self, lines: DataFrame) -> DataFrame:
        if self._booked_totals is not None:
            return self._booked_totals
        return write_and_reload(super()._initial_totals(lines), "basket_totals")

    def _changes(self, lines: DataFrame) -> dict[str, DataFrame]:
        changes = super()._changes(lines)
        totals = materialize(changes["totals"])
        affected_customers = Lookup.of_keys(totals, ["customer_id"])
        updated_baskets = baskets.summarise_totals(totals)
        existing_scores = self._store.read("scores", affected_customers).join(
            updated_baskets, BASKET_KEYS, "left_anti"
        )
        gap = struct("gap_days")
        candidates = materialize(
            union_all(
                [
                    updated_baskets,
                    existing_scores.select(
                        *updated_baskets.columns, gap.alias("scored_with")
                    ),
                ]
            )
        )
        other_baskets = Lookup.of_keys(candidates, BASKET_KEYS).exclude(
            self._store.read("times", affected_customers)
        )
        baskets_to_score = (
            with_gaps(candidates, other_baskets)
            .filter(~gap.eqNullSafe(col("scored_with")))
            .drop("scored_with")
        )
        invoice_dates = totals.select(*BASKET_KEYS, "invoice_date")
        return {
            **changes,
            "totals": totals,
            "times": invoice_dates,
            "scores": self._score(baskets_to_score),
        }

    def _score(self, baskets_with_gaps: DataFrame) -> DataFrame:
        return self._model.score(
            with_features(baskets_with_gaps, self._model.usual_gap).filter(
                self._model.applies()
            )
        )

    def _model_id(self) -> str:
        return self._store.read("model").first().uid
