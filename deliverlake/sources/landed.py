"""Batch scans of landed tables.

A landed table is Parquet under ``<root>/<topic>/year=/month=/day=/hour=``, as the
ingestion job writes it; a single file ``<root>/<topic>.parquet`` is read the
same way. Partition discovery turns the folder names back into the calendar
columns, so filters on ``year``/``month``/``day``/``hour`` prune whole folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deliverlake.streaming.compaction import read_landed_files


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``: ``<name>.parquet`` if present, else the ``<name>`` folder."""
    base = table_path(root, name)
    try:
        return spark.read.parquet(f"{base}.parquet")
    except AnalysisException:
        return read_landed_files(spark, base)
