"""Merging the small files that landing leaves in each hour's folder.

A landing query commits a few files every minute and keeps a log of them, so its
files must stay as they are. Compaction therefore writes beside them:

* ``<table>/_compacted/year=/month=/day=/hour=/run=<n>`` holds the merged rows of
  the hours that run n compacted,
* ``<table>/_compactions/<n>`` says which landed files the runs up to n have merged
  (``merged``) and which merged folders hold an hour's rows now (``current``).

``read_landed_files`` reads the current folders and the landed files not merged
yet, by the newest run marked complete. The marker is the last thing a run writes,
so readers switch at once and a run that breaks off changes nothing for them. Rows
that land later are new files and visible right away; they are merged into their
hour by a later run. Only hours with new files are looked at, so a run without
any writes nothing.

Merged files stay where they are: readers who began before a run still need them.
``merged_files`` lists them for whoever retires them. One compaction may work on a
table at a time: of two at once, one fails.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deliverlake.operators.merge import COMPLETE, row_hash
from deliverlake.sources.files import child_names, create_marker, path_exists
from deliverlake.topics import CALENDAR_COLUMNS

RUNS = "_compactions"
COMPACTED = "_compacted"
#: Landed data of an hour above this many bytes is spread over several files of about this size.
TARGET_BYTES = 128 << 20
#: Tables compacted at the same time.
TABLES_AT_ONCE = 4


def _runs(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all runs, newest first, broken-off ones included."""
    return sorted(map(int, child_names(spark, f"{table}/{RUNS}")), reverse=True)


def _state(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete run."""
    folders = (f"{table}/{RUNS}/{n}" for n in _runs(spark, table))
    return next((f for f in folders if path_exists(spark, f"{f}/{COMPLETE}")), None)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, hour, length`` of the data files below ``folder``; of a landed table, the committed ones.

    ``hour`` is the part of the path that names the hour, such as ``year=2026/month=3/day=2/hour=5``.
    """
    listed = spark.read.format("binaryFile").load(folder).select("path", "length")
    named = "/".join(f"{c}=[^/]+" for c in CALENDAR_COLUMNS)
    return listed.select("path", F.regexp_extract("path", named, 0).alias("hour"), "length")


def merged_files(spark: SparkSession, table: str) -> DataFrame:
    """``path`` of the landed files whose rows stand in merged files now."""
    state = _state(spark, table)
    return spark.createDataFrame([], "path string") if state is None else spark.read.parquet(f"{state}/merged")


def _read(spark: SparkSession, table: str, schema: StructType | None, folders: list[str], files: list[str]) -> DataFrame:
    """The rows of merged ``folders`` and landed ``files``."""
    reader = lambda base: (spark.read if schema is None else spark.read.schema(schema)).option("basePath", base)
    parts = [reader(f"{table}/{COMPACTED}").parquet(*[f"{table}/{COMPACTED}/{f}" for f in folders]).drop("run")] if folders else []
    parts += [reader(table).parquet(*files)] if files else []
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_landed_files(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """A landed table, each row once, from merged files where there are any."""
    state = _state(spark, table)
    if state is None:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(table)
    folders = [f"{r.hour}/run={r.run}" for r in spark.read.parquet(f"{state}/current").collect()]
    files = [r.path for r in _files(spark, table).join(merged_files(spark, table), "path", "left_anti").select("path").collect()]
    return _read(spark, table, schema, folders, files)


def compact_table(spark: SparkSession, table: str, schema: StructType, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of every hour that has new ones and more files than its size needs; returns the number of hours."""
    state = _state(spark, table)
    merged = merged_files(spark, table)
    current = spark.createDataFrame([], "hour string, run int, files long, length long") if state is None else spark.read.parquet(f"{state}/current")
    fresh = _files(spark, table).join(merged, "path", "left_anti")
    sizes = fresh.groupBy("hour").agg(F.count("*").alias("new_files"), F.sum("length").alias("new_length"))
    together = sizes.join(current, "hour", "left").na.fill(0, ["files", "length"])
    wanted = F.ceil((F.col("new_length") + F.col("length")) / target_bytes)
    # One row for each hour with new files.
    work = [r for r in together.withColumn("wanted", wanted).collect() if r.new_files + r.files > max(1, r.wanted)]
    if not work:
        return 0
    number = max(_runs(spark, table), default=0) + 1
    run = f"{table}/{RUNS}/{number}"
    create_marker(spark, f"{run}/_STARTED")

    hours = F.broadcast(spark.createDataFrame([(r.hour, max(1, r.wanted)) for r in work], "hour string, wanted long"))
    new = [r.path for r in fresh.join(hours, "hour", "left_semi").select("path").collect()]
    rows = _read(spark, table, schema, [f"{r.hour}/run={r.run}" for r in work if r.run is not None], new)
    named = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for c in CALENDAR_COLUMNS])
    dealt = rows.withColumn("hour_name", named).join(hours.withColumnRenamed("hour", "hour_name"), "hour_name")
    dealt = dealt.withColumn("part", F.pmod(row_hash(schema), F.col("wanted"))).repartition("hour_name", "part")
    written = dealt.select(*schema.names, F.lit(number).alias("run"))
    written.write.mode("append").partitionBy(*CALENDAR_COLUMNS, "run").parquet(f"{table}/{COMPACTED}")

    made = _files(spark, f"{table}/{COMPACTED}").where(F.col("path").contains(f"/run={number}/"))
    made = made.groupBy("hour").agg(F.lit(number).alias("run"), F.count("*").alias("files"), F.sum("length").alias("length"))
    current.join(hours, "hour", "left_anti").unionByName(made).write.parquet(f"{run}/current")
    merged.unionByName(spark.createDataFrame([(p,) for p in new], "path string")).write.parquet(f"{run}/merged")
    create_marker(spark, f"{run}/{COMPLETE}")
    return len(work)


def compact_tables(spark: SparkSession, tables: dict[str, StructType], target_bytes: int = TARGET_BYTES) -> dict[str, int]:
    """Compact several tables, a few at a time; the number of hours compacted by table."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        done = pool.map(lambda t: compact_table(spark, t, tables[t], target_bytes), tables)
        return dict(zip(tables, done))


def files_by_hour(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """``topic``, the calendar columns, ``rows`` and the ``files`` that hold them, for tables given by topic."""
    out = None
    for topic, rows in tables:
        seen = rows.select(*CALENDAR_COLUMNS, F.input_file_name().alias("file"))
        found = seen.groupBy(*CALENDAR_COLUMNS).agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
        found = found.select(F.lit(topic).alias("topic"), *CALENDAR_COLUMNS, "rows", "files")
        out = found if out is None else out.unionByName(found)
    return out
