"""Helpers for building small tables and comparing results."""

import io
import math
import os
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.ml.model import TreeSettings
from tillroll.sources.tables import LINE_DELIVERIES

SMALL_TREE_SETTINGS = TreeSettings(trees=4, depth=3)

TABLE_NAMES = (
    "invoice_lines",
    "line_deliveries",
    "raw_csv_records",
    "clean_csv_records",
    "scored_orders",
)

# Force small inputs through the large-data code paths: many slices and partitions, and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillroll.broadcastLimitBytes": "-1",
    "spark.tillroll.storePartitionBytes": "6000",
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def make_line(
    invoice="1",
    code="A",
    quantity=1,
    time="2011-01-03 10:00",
    price="2",
    customer="1",
    country="UK",
    text="Mug",
):
    """Build a raw invoice line tuple, using typical defaults for unspecified fields."""
    return (
        invoice,
        code,
        text,
        quantity,
        at(time),
        None if price is None else Decimal(price),
        customer,
        country,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path | str, rows: Iterable[Sequence], schema: StructType
) -> None:
    pq.write_table(make_arrow_table(rows, schema), path)


def write_csv_files(records: DataFrame, output_dir: Path) -> str:
    """Write a small DataFrame of CSV records back to files and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for file_name, _, text in sorted(records.collect()):
        with open(output_dir / file_name, "a", encoding="utf-8") as file:
            file.write(text + "\n")
    return str(output_dir)


def shuffled_batches(data_dir: str, num_batches: int) -> list[list[tuple]]:
    """Randomly split the line deliveries into batches, so that invoices and redelivered duplicates span batches."""
    rows = [
        tuple(row.values())
        for row in pq.read_table(LINE_DELIVERIES.path(data_dir)).to_pylist()
    ]
    random.Random(5).shuffle(rows)
    return [rows[batch_index::num_batches] for batch_index in range(num_batches)]


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = scores[labels == 1]
    negatives = scores[labels != 1]
    return float(
        np.mean(
            [
                np.mean(score > negatives) + np.mean(score == negatives) / 2
                for score in positives
            ]
        )
    )


def auc_of(predictions: DataFrame) -> float:
    return pairwise_auc(
        *np.array(collect_sorted(predictions, "true_return", "prob_return")).T
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only the given columns."""
    return _sort_rows(df.select(*columns) if columns else df)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding errors."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the result of ``sql`` on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_to_spark = {
            "varchar": "string",
            "integer": "int",
            "timestamp": "timestamp_ntz",
        }
        types = [
            str(data_type).lower().replace(" ", "") for data_type in expected.types
        ]
        assert actual.columns == expected.columns
        assert [data_type for _, data_type in actual.dtypes] == [
            duckdb_to_spark.get(name, name) for name in types
        ]
        assert_rows(actual, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: object, name: str, afterwards: bool = False) -> Iterator[None]:
    """Patch a function to raise ``Stopped``, calling the original first if ``afterwards`` is true."""
    original = getattr(owner, name)

    def raise_stopped(*args):
        if afterwards:
            original(*args)
        raise Stopped

    with mock.patch.object(owner, name, raise_stopped):
        yield


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        if value is None or value != value:
            return 1, str(value)
        return 0, float(f"{value:.9g}") if isinstance(value, float) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
