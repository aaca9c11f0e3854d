"""Parquet table definitions. Each table is a file or directory named ``<table>.parquet`` in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.runtime import files


@dataclass(frozen=True)
class Table:
    """A named table with a declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return files.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


# Booked ledger lines, typed but not cleaned. There is no primary key and all columns are nullable.
INVOICE_LINES = Table("invoice_lines", schemas.RAW_LINE)

# Lines that arrived after the ledger closed. Rows with the same delivery_id are duplicates.
LINE_DELIVERIES = Table("line_deliveries", schemas.DELIVERY)

# CSV files of raw and cleaned invoice lines, ingested as one row per line of text.
RAW_CSV_RECORDS = Table("raw_csv_records", schemas.CSV_RECORD)
CLEAN_CSV_RECORDS = Table("clean_csv_records", schemas.CSV_RECORD)

# Orders with their model score and true label.
SCORED_ORDERS = Table("scored_orders", schemas.SCORED_ORDER)
