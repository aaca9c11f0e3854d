"""Split a corpus into shards stratified by source.

Each source's rows are randomly ordered and given evenly spaced fractional ranks between 0 and 1. A global sort on that
rank interleaves the sources, so any contiguous range, such as a shard or its prefix, preserves the source distribution.
Only built-in Spark expressions are used, and both rankings are distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillroll.llm.rows import row_key
from tillroll.operators.windows import group_sum, sliced_window, sum_before
from tillroll.runtime.scratch import materialize, write_and_reload

_ASSIGNMENT_COLUMNS = ("doc_id", "source", "shard", "slot")


def assign_shards(
    docs: DataFrame, n_shards: int, *extra_cols: Column | str, seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot``, returned with ``doc_id``, ``source`` and ``extra_cols``.

    Shard sizes differ by at most one row, so some are empty if there are fewer rows than shards. The result depends on
    ``doc_id``, ``text``, ``source`` and the seed, not on input partitioning. Other columns are shuffled only if listed
    in ``extra_cols``; any whose name collides with one of the four assignment columns is dropped.

    Null sources form their own stratum. Null ids and null, empty or long texts are assigned normally. Duplicate rows
    each get their own slot, and ties are broken by source. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    names = docs.select(*extra_cols).columns
    passthrough = [
        col
        for col, name in zip(extra_cols, names, strict=True)
        if name.lower() not in _ASSIGNMENT_COLUMNS
    ]
    rows = materialize(
        docs.select(
            "doc_id",
            "source",
            struct(*passthrough).alias("carried"),
            xxhash64(lit(seed), row_key()).alias("draw"),
            # Tiebreaker for duplicate rows, so any number of them can be split across tasks.
            monotonically_increasing_id().alias("copy"),
        )
    )
    one = lit(1)
    ranked = sliced_window(
        rows,
        ["source"],
        ["draw", "doc_id", "copy"],
        rank=sum_before(one),
        of=group_sum(one),
    )
    normalized = ranked.select(
        "doc_id",
        "source",
        "carried",
        ((F.col("rank") + 0.5) / F.col("of")).alias("fraction"),
    )
    return (
        sliced_window(
            normalized,
            [],
            ["fraction", "source"],
            place=sum_before(one),
            total=group_sum(one),
        )
        .withColumn("shard", expr(f"place * {n_shards} div total").cast("int"))
        .withColumn(
            "slot", expr(f"place - (shard * total + {n_shards - 1}) div {n_shards}")
        )
        .select(*_ASSIGNMENT_COLUMNS, "carried.*")
    )


def write_shards(docs: DataFrame, n_shards: int, path: str, seed: int = 0) -> None:
    """Write the texts to a new Parquet directory partitioned by ``shard``, in slot order across sorted file names.

    The text column is excluded from both rankings and joined back afterwards on a unique row id.
    """
    indexed = write_and_reload(
        docs.select(
            "doc_id", "source", "text", monotonically_increasing_id().alias("row")
        ),
        "texts",
    )
    sharded = (
        assign_shards(indexed, n_shards, "row", seed=seed)
        .join(indexed.select("row", "text"), "row")
        .drop("row")
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
