"""Column expressions and DataFrame helpers for document keys, digests and spans."""

import json
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    from_json,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillroll.operators.frames import single_row_df
from tillroll.operators.joins import Lookup


def row_key() -> Column:
    """Return a non-null key that rows share only if both ``doc_id`` and ``text`` match."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))


def digest(column: Column | str = "text") -> Column:
    """Return the SHA-256 hash of a string or binary column, truncated to 128 bits. Null is treated as empty."""
    return substring(unhex(sha2(coalesce(column, lit("")).cast("binary"), 256)), 1, 16)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_by_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep the documents whose ``row_key`` is present in (``left_semi``) or absent from (``left_anti``) ``keys_df``."""
    join_key = unused_column_name(docs, "row_key")
    lookup = Lookup.of_keys(keys_df.select(col("row_key").alias(join_key)), [join_key])
    return lookup.join(docs.withColumn(join_key, row_key()), how).drop(join_key)


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return single_row_df(
        spark, inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into one sorted ``spans`` array per key."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(key, "start", "end")
        .distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(key)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
