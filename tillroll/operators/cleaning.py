"""Cleaning rules, and data quality reports on dropped rows and rule violations in delivered data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from tillroll.functions.text import is_blank, is_credit_note
from tillroll.schemas import ANONYMOUS, LINE_VALUE, NO_DESCRIPTION


def has_valid_price() -> Column:
    """Return a predicate for positive prices. Zero, negative and null prices indicate errors and test entries."""
    return col("unit_price") > 0


def line_value() -> Column:
    """Return the exact signed value of a line."""
    return (col("quantity") * col("unit_price")).cast(LINE_VALUE)


def clean_lines(raw: DataFrame, *, keep_anonymous: bool = True) -> DataFrame:
    """Drop lines without a valid price, fill missing values and add ``is_return`` and ``total_price``.

    Duplicate lines are legitimate and are kept. Null customer IDs become ``Anonymous``, or their lines are dropped
    if ``keep_anonymous`` is false. Other columns pass through. Supports streaming input.
    """
    lines = raw.filter(has_valid_price())
    if not keep_anonymous:
        lines = lines.filter(col("customer_id").isNotNull())
    description = col("description")
    return lines.withColumns(
        {
            "description": when(is_blank(description), NO_DESCRIPTION).otherwise(
                description
            ),
            "customer_id": coalesce("customer_id", lit(ANONYMOUS)),
            "is_return": is_credit_note(col("invoice_no")),
            "total_price": line_value(),
        }
    )


def find_dropped_keys(raw: DataFrame) -> DataFrame:
    """Find the customers, products and invoices whose lines are all dropped by cleaning."""
    key_kinds = {
        "customer_id": "customer",
        "stock_code": "product",
        "invoice_no": "invoice",
    }
    return (
        raw.withColumn("kept", _is_kept())
        .withColumnsRenamed(key_kinds)
        .unpivot("kept", list(key_kinds.values()), "kind", "key_value")
        .filter(col("key_value").isNotNull())
        .groupBy("kind", "key_value")
        .agg(count("*").alias("dropped_lines"), bool_or("kept").alias("survives"))
        .filter(~col("survives"))
        .drop("survives")
    )


def count_return_markers(raw: DataFrame) -> DataFrame:
    """Count lines and invoices by return indicators (credit prefix, quantity sign) and whether cleaning keeps them."""
    quantity = col("quantity")
    sign = (
        when(quantity < 0, "negative")
        .when(quantity == 0, "zero")
        .when(quantity > 0, "positive")
        .otherwise("missing")
    )
    return raw.groupBy(
        is_credit_note(col("invoice_no")).alias("is_credit"),
        sign.alias("quantity_sign"),
        _is_kept().alias("kept"),
    ).agg(
        count("*").alias("line_count"), count_distinct("invoice_no").alias("invoices")
    )


def count_rule_violations(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count violations of each cleaning rule per group of cleaned lines, and flag whether each group passes."""
    violations = {
        "bad_price": ~_is_kept(),
        "blank_description": is_blank(col("description")),
        "missing_customer": col("customer_id").isNull(),
        "wrong_flag": ~col("is_return").eqNullSafe(is_credit_note(col("invoice_no"))),
        "wrong_total": ~col("total_price").eqNullSafe(line_value()),
    }
    return (
        lines.withColumns(violations)
        .groupBy(*by)
        .agg(
            count("*").alias("line_count"),
            *[count_if(rule).alias(rule) for rule in violations],
            count_if(greatest(*violations)).alias("failed_lines"),
        )
        .withColumn("passed", col("failed_lines") == 0)
    )


def _is_kept() -> Column:
    return coalesce(has_valid_price(), lit(False))
