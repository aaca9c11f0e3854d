"""Merge-on-read Parquet tables with atomic upserts.

A commit writes only the changed rows to new folders, then records those folders in the commit log. Readers
see the previous snapshot until the log entry exists, so a job can be interrupted at any point and rerun. Large
folders are hash-partitioned on an expression that clusters each increment, so it reads only a few partitions.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillroll.operators.frames import empty_df, union_all
from tillroll.operators.joins import Lookup
from tillroll.runtime import files
from tillroll.runtime.concurrency import run_concurrently

# Compact a table's recent folders once its folder count exceeds this limit, to bound read cost.
MAX_FOLDERS = 32

PARTITION_BYTES_SETTING = "spark.tillroll.storePartitionBytes"
DEFAULT_PARTITION_BYTES = 4 * 1024 * 1024
MAX_PARTITIONS = 2**15

# Invoice numbers are sequential, so those in one increment usually share a prefix.
INVOICE_RANGE = "left(invoice_no, length(invoice_no) - 2)"

log = logging.getLogger(__name__)


class TableLayout(NamedTuple):
    """A table's keys and partitioning. Rows are upserted on non-null ``keys``; a table without keys is append-only.

    ``locality`` is the SQL expression used for hash partitioning. Its value must never change for a given key.
    """

    keys: Sequence[str] = ()
    locality: str | None = None


class TableStore:
    """A snapshot of the tables in one folder, taken when the store is opened. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, layouts: Mapping[str, TableLayout]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._layouts = layouts
        self._journal = files.Journal(spark, files.join(folder, "journal"))
        self._tables = self._journal.latest() or {}

    def has(self, table: str) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return table in self._tables

    def read(self, table: str, lookup: Lookup | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered to those matching ``lookup``.

        The lookup must include the columns in the table's locality expression, which are used for partition pruning.
        """
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table!r} has been stored in {self._folder}"
            )
        return self._current_rows(table, self._folders(table), lookup)

    def commit(self, **changes: DataFrame) -> None:
        """Atomically append or upsert rows into the named tables. Keyed tables allow one row per key per commit."""

        def write_changes(table: str) -> dict:
            return self._write(table, changes[table], after=self._folders(table))

        self._publish(run_concurrently(self._spark, write_changes, changes))
        for table in changes:
            if len(self._folders(table)) > MAX_FOLDERS:
                self._compact(table)

    def _compact(self, table: str) -> None:
        """Compact the recent folders into one, leaving the originals on disk for active readers.

        Leading folders are skipped while each is larger than all later ones combined, so small updates
        never trigger a full rewrite of a large table.
        """
        folders = self._folders(table)
        sizes = [
            files.size_in_bytes(self._spark, files.join(self._folder, name))
            for name in folders
        ]
        start = 0
        while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self._publish(
            {
                table: self._write(
                    table,
                    self._current_rows(table, folders[start:]),
                    after=folders[:start],
                )
            }
        )

    def _current_rows(
        self, table: str, folders: Sequence[str], lookup: Lookup | None = None
    ) -> DataFrame:
        keys = list(self._layout(table).keys)
        max_partitions = max(map(_get_partition_count, folders))
        lookup_partitions = (
            None
            if lookup is None
            else self._partitions_of(table, lookup.table, max_partitions)
        )

        def scan(
            folder_names: Sequence[str], partitions: set[int] | None = lookup_partitions
        ) -> DataFrame:
            df = self._scan(table, folder_names, partitions)
            return df if lookup is None else lookup.filter(df)

        if not keys or len(folders) == 1:
            return scan(folders)
        # The base folder is usually by far the largest, so skip the anti join for its unchanged partitions.
        changes = _union_versions([scan([name]) for name in folders[1:]])
        dfs = [_get_latest_records(changes, keys)]
        base_df = scan(folders[:1])
        count = _get_partition_count(folders[0])
        if (
            lookup is None
            and (changed_partitions := self._partitions_of(table, changes, count))
            is not None
        ):
            dfs.append(scan(folders[:1], set(range(count)) - changed_partitions))
            base_df = scan(folders[:1], changed_partitions)
        return union_all([*dfs, base_df.join(changes, keys, "left_anti")])

    def _partitions_of(
        self, table: str, rows: DataFrame, num_partitions: int
    ) -> set[int] | None:
        """Return the partition IDs that the rows hash to, or None if there is only one partition."""
        if num_partitions == 1:
            return None
        return {
            part_id
            for (part_id,) in rows.select(self._partition(table, num_partitions))
            .distinct()
            .collect()
        }

    def _partition(self, table: str, num_partitions: int) -> Column:
        return pmod(xxhash64(expr(self._layout(table).locality)), lit(num_partitions))

    def _scan(
        self, table: str, folders: Iterable[str], partitions: set[int] | None
    ) -> DataFrame:
        """Scan folders with partition pruning. Counts are powers of two, so IDs map to smaller counts by modulo."""
        schema = StructType.fromJson(self._tables[table]["schema"])
        paths = []
        for name in folders:
            path, num_partitions = files.join(self._folder, name), _get_partition_count(
                name
            )
            if partitions is None or num_partitions == 1:
                paths.append(path)
                continue
            partition_glob = (
                "part={"
                + ",".join({str(part_id % num_partitions) for part_id in partitions})
                + "}"
            )
            if partitions and files.count_entries(self._spark, path, partition_glob):
                paths.append(files.join(path, partition_glob))
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else empty_df(self._spark, schema)

    def _layout(self, table: str) -> TableLayout:
        return self._layouts.get(table, TableLayout())

    def _folders(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if self.has(table) else []

    def _write(self, table: str, rows: DataFrame, after: Sequence[str]) -> dict:
        """Write the rows unpartitioned to measure their size, then rewrite them partitioned only if large enough."""
        name = files.join(table, files.unique_name("rows"))
        initial_path = files.join(self._folder, name)
        rows.write.parquet(initial_path)
        target = int(
            self._spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
        )
        if (
            self._layout(table).locality
            and (ratio := files.size_in_bytes(self._spark, initial_path) // target) > 1
        ):
            num_partitions = min(2 ** (ratio.bit_length() - 1), MAX_PARTITIONS)
            name = f"{name}.{num_partitions}"
            df = self._spark.read.schema(rows.schema).parquet(initial_path)
            partitioned_df = df.withColumn(
                "part", self._partition(table, num_partitions)
            ).hint("rebalance", "part")
            partitioned_df.write.partitionBy("part").parquet(
                files.join(self._folder, name)
            )
        return {"schema": rows.schema.jsonValue(), "folders": [*after, name]}

    def _publish(self, updated_tables: Mapping[str, dict]) -> None:
        tables = {**self._tables, **updated_tables}
        self._journal.append(tables)
        self._tables = tables
        log.info("Committed %s in %s", ", ".join(updated_tables), self._folder)


def _get_partition_count(folder: str) -> int:
    """Parse the partition count from the folder name's suffix, defaulting to 1 for unpartitioned folders."""
    return int(folder.partition(".")[2] or 1)


def _union_versions(versions: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("_version", lit(version)) for version, df in enumerate(versions)
    )


def _get_latest_records(versioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc("_version"))
    )
    return (
        versioned_df.withColumn("_age", row_number)
        .filter(col("_age") == 1)
        .drop("_age", "_version")
    )
