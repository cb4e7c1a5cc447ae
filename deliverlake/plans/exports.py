"""Exports of landed tables for other tools, and the plain batch append.

ORC and CSV exports keep the landed layout, ``year/month/day/hour`` folders
(rows without an event time under the null partition), and read back as the
same multiset of rows. CSV cannot hold structs, so point columns become JSON
text; values with commas, quotes or line breaks are quoted, quotes doubled,
surrounding white space kept, nulls written as ``\\N`` so that they stay
distinct from empty text (text that reads ``\\N`` itself gets one more
backslash, taken off on reading), and instants keep their microseconds (years beyond
9999 included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from deliverlake.session import run_folder
from deliverlake.sources.files import path_exists
from deliverlake.sources.landed import read_table
from deliverlake.streaming.landing import CSV_OPTIONS, landed_schema, restore_text, text_safe
from deliverlake.topics import CALENDAR_COLUMNS

def write_partitioned(df: DataFrame, path: str, file_format: str, options: dict[str, str] | None = None) -> None:
    """Append ``df`` under ``path`` in the landed folder layout."""
    df.write.mode("append").options(**(options or {})).partitionBy(*CALENDAR_COLUMNS).format(file_format).save(path)


def export_orc(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as ORC in the landed layout and return the dataset read back."""
    write_partitioned(df, path, "orc")
    return df.sparkSession.read.schema(df.schema).orc(path).select(*df.columns)


def csv_schema(schema: StructType) -> StructType:
    """The schema of the CSV export: struct columns as text."""
    return StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, StructType) else f.dataType) for f in schema.fields]
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header in the landed layout and return the files read back."""
    flat = text_safe(df)
    write_partitioned(flat, path, "csv", CSV_OPTIONS)
    back = df.sparkSession.read.schema(csv_schema(df.schema)).options(**CSV_OPTIONS).csv(path)
    return restore_text(back).select(*df.columns)


def _landed_orders(spark: SparkSession, root: str) -> DataFrame:
    schema = landed_schema("order_placed_events")
    return read_table(spark, root, "order_placed_events").select(*[f.name for f in schema.fields])


def export_orders_orc(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The landed orders as an ORC dataset partitioned by calendar columns."""
    return export_orc(_landed_orders(spark, root), out or run_folder(spark, "orders-orc"))


def export_orders_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The landed orders as CSV with a header, the delivery address as JSON text."""
    return export_csv(_landed_orders(spark, root), out or run_folder(spark, "orders-csv"))


# --- plain append ------------------------------------------------------------

class StreamingSinkFolderError(ValueError):
    """Raised when a batch append targets a folder written by a streaming file sink."""


def append_batch(batch: DataFrame, path: str) -> None:
    """Append a batch to unpartitioned Parquet at ``path``; no de-duplication.

    A folder that holds a streaming file sink's output is refused: readers
    trust the sink's commit log there, so appended files would be invisible.
    Appending is not idempotent; a retried append adds the rows again.
    """
    if path_exists(batch.sparkSession, f"{path.rstrip('/')}/_spark_metadata"):
        raise StreamingSinkFolderError(f"{path} holds a streaming sink's output; append elsewhere")
    batch.write.mode("append").parquet(path)


# Reference SQL (DuckDB over views named after the tables): the archive after two appends.
ARCHIVE_TWICE_SQL = """
SELECT * FROM order_delivery_events
UNION ALL
SELECT * FROM order_delivery_events
"""


def archive_batch_append(spark: SparkSession, root: str, out: str | None = None, runs: int = 2) -> DataFrame:
    """Append the landed delivery rows to an empty archive folder ``runs`` times and read it back."""
    archive = out or run_folder(spark, "delivery-archive")
    batch = read_table(spark, root, "order_delivery_events")
    batch = batch.select(*[f.name for f in landed_schema("order_delivery_events").fields])
    for _ in range(runs):
        append_batch(batch, archive)
    return spark.read.schema(batch.schema).parquet(archive)
