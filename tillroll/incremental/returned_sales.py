"""Incremental matching of delivered sale lines to delivered returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.incremental.base import IncrementalTable
from tillroll.operators.joins import Lookup
from tillroll.operators.returns import PURCHASE_KEYS, is_traceable, returned_sales
from tillroll.sources.store import TableLayout

_COLUMNS = ["delivery_id", "invoice_no", *PURCHASE_KEYS, "invoice_date"]


class ReturnedSales(IncrementalTable):
    """Sale lines with the date of their first return within the horizon, regardless of arrival order.

    Lines are keyed by ``delivery_id``, so booked lines are excluded.
    """

    LAYOUTS = {
        "sales": TableLayout(locality="customer_id"),
        "returns": TableLayout(locality="customer_id"),
        "matches": TableLayout(["delivery_id"], "customer_id"),
    }

    def read(self) -> DataFrame:
        return self._store.read("matches")

    def _initial(self, lines: DataFrame) -> dict[str, DataFrame]:
        empty_lines = (
            lines.limit(0)
            .withColumn("delivery_id", lit(None).cast("long"))
            .select(_COLUMNS)
        )
        matches = empty_lines.withColumn("first_return_date", col("invoice_date"))
        return {"sales": empty_lines, "returns": empty_lines, "matches": matches}

    def _changes(self, lines: DataFrame) -> dict[str, DataFrame]:
        lines = lines.filter(is_traceable()).dropna(subset=_COLUMNS)
        new_sales = lines.filter(~col("is_return")).select(_COLUMNS)
        new_returns = lines.filter("is_return").select(_COLUMNS)
        # Only a new return can affect an existing sale, which is then rematched against all returns.
        sales = new_sales.unionByName(
            self._store.read("sales", Lookup.of_keys(new_returns, PURCHASE_KEYS))
        )
        returns = new_returns.unionByName(
            self._store.read("returns", Lookup.of_keys(lines, PURCHASE_KEYS))
        )
        return {
            "sales": new_sales,
            "returns": new_returns,
            "matches": returned_sales(sales, returns),
        }
