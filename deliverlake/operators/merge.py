"""Upserts into keyed tables stored as Parquet, without a table format.

A keyed table is a folder of numbered snapshots. A merge reads the current
snapshot, combines it with the incoming rows, keeps the winning row per key,
writes the result as the next snapshot and marks it complete. Readers follow
the newest complete one, so a merge that fails half-way changes nothing for
them; older snapshots stay until whoever runs the table retires them. One
merge may write to a table at a time: of two at once, one fails.

A large table can be kept in buckets, by a hash of the key. A merge then reads
and rewrites only the buckets its incoming keys fall into. Each snapshot lists
where every bucket stands, so the others stay where an earlier merge wrote them.

The winner is chosen by a grouped ``max`` over ``(ordering..., row)``, which is
partially aggregated before the shuffle. Latest-wins is idempotent: merging
the same input again, or a table into itself, changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deliverlake.operators.versions import latest_by_key
from deliverlake.sources.files import child_names, create_marker, path_exists

SNAPSHOT = "snapshot-"
COMPLETE = "_COMPLETE"
LISTING = "buckets"
#: A new table gets a bucket for so many incoming rows, but at least and at most so many buckets.
BUCKET_ROWS = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 8192


class Buckets(NamedTuple):
    """``numbers`` of the buckets that a merge rewrites, of ``count`` in all."""

    count: int
    numbers: set[int]


def latest_wins(
    existing: DataFrame | None,
    incoming: DataFrame,
    key: str,
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """One row per key from ``existing`` and ``incoming`` by greatest ``order``.

    Both frames must carry ``columns`` and every column named in ``order``;
    rows with a null key are dropped.
    """
    parts = incoming if existing is None else existing.unionByName(incoming, allowMissingColumns=True)
    winners = latest_by_key(parts, [key], list(order))
    return winners.select(*columns)


def write_snapshot(df: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Write ``df`` as the Parquet snapshot at ``path`` and return it read back.

    With ``key``, rows are sorted by it inside each task's files (no
    shuffle), so Parquet's min/max statistics let lookups by key skip most
    row groups.
    """
    if key is not None:
        df = df.sortWithinPartitions(key)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all snapshots of ``table``, newest first, unfinished ones included."""
    names = child_names(spark, table)
    return sorted((int(n[len(SNAPSHOT):]) for n in names if n.startswith(SNAPSHOT)), reverse=True)


def _current(spark: SparkSession, table: str) -> str | None:
    """The folder of the newest complete snapshot."""
    for number in _snapshots(spark, table):
        folder = f"{table}/{SNAPSHOT}{number}"
        if path_exists(spark, f"{folder}/{COMPLETE}"):
            return folder
    return None


_LISTED = "part string, bucket int, snapshot int, count int"


def _listing(spark: SparkSession, folder: str | None) -> list[tuple[str, int, int, int]] | None:
    """``part, bucket, snapshot, count`` for each bucket with rows; None for a table without buckets."""
    if folder is None or not path_exists(spark, f"{folder}/{LISTING}"):
        return None
    return [tuple(r) for r in spark.read.schema(_LISTED).parquet(f"{folder}/{LISTING}").collect()]


def _bucket_paths(table: str, part: str, listing: list[tuple[str, int, int, int]]) -> list[str]:
    return [f"{table}/{SNAPSHOT}{snapshot}/{part}/key_bucket={bucket}" for name, bucket, snapshot, _ in listing if name == part]


def read_current(spark: SparkSession, table: str, part: str, buckets: Buckets | None = None) -> DataFrame | None:
    """``part`` of the newest complete snapshot of ``table``, or only ``buckets`` of it; None if nothing is there."""
    folder = _current(spark, table)
    listing = _listing(spark, folder)
    if folder is None or listing is None:
        return None if folder is None else spark.read.parquet(f"{folder}/{part}")
    paths = _bucket_paths(table, part, [r for r in listing if buckets is None or r[1] in buckets.numbers])
    return spark.read.parquet(*paths) if paths else None


def touched_buckets(table: str, keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> Buckets:
    """The buckets of ``table`` that hold the values of the only column of ``keys``.

    A new table, and one that had no buckets so far, is written whole. The number of its buckets stays.
    """
    listing = _listing(keys.sparkSession, _current(keys.sparkSession, table))
    if not listing:
        count = min(max(math.ceil(keys.count() / bucket_rows), MIN_BUCKETS), MAX_BUCKETS)
        return Buckets(count, set(range(count)))
    count = listing[0][3]
    return Buckets(count, {r[0] for r in keys.select(_bucket(keys.columns[0], count)).distinct().collect()})


def _bucket(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def publish_buckets(spark: SparkSession, table: str, parts: Mapping[str, DataFrame], key: str, buckets: Buckets) -> dict[str, DataFrame]:
    """Write ``parts``, the new rows of ``buckets``, as the next snapshot and return the whole table read back.

    Spark splits large buckets into several files and writes small ones together in one task.
    """
    number = max(_snapshots(spark, table), default=0) + 1
    folder = f"{table}/{SNAPSHOT}{number}"
    listing = [r for r in _listing(spark, _current(spark, table)) or [] if r[1] not in buckets.numbers]
    for name, df in parts.items():
        rows = df.withColumn("key_bucket", _bucket(key, buckets.count)).hint("rebalance", "key_bucket")
        rows.sortWithinPartitions("key_bucket", key).write.partitionBy("key_bucket").parquet(f"{folder}/{name}")
        written = [n.split("=")[1] for n in child_names(spark, f"{folder}/{name}") if n.startswith("key_bucket=")]
        listing += [(name, int(b), number, buckets.count) for b in written]
    spark.createDataFrame(listing, _LISTED).coalesce(1).write.parquet(f"{folder}/{LISTING}")
    create_marker(spark, f"{folder}/{COMPLETE}")
    paths = {name: _bucket_paths(table, name, listing) for name in parts}
    return {
        name: spark.read.schema(df.schema).parquet(*paths[name]) if paths[name] else spark.createDataFrame([], df.schema)
        for name, df in parts.items()
    }


def publish(spark: SparkSession, table: str, parts: Mapping[str, DataFrame], key: str | None = None) -> dict[str, DataFrame]:
    """Write ``parts`` as the next snapshot of ``table``, make it current and return it read back."""
    number = max(_snapshots(spark, table), default=0) + 1
    folder = f"{table}/{SNAPSHOT}{number}"
    written = {name: write_snapshot(df, f"{folder}/{name}", key) for name, df in parts.items()}
    create_marker(spark, f"{folder}/{COMPLETE}")
    return written


def with_null_flags(schema: StructType, within: Column | None = None) -> list[Column]:
    """Every field of ``schema``, members of structs too, each followed by whether it is null.

    Spark's hashes skip nulls, so without the flags ``(5, null)`` and
    ``(null, 5)`` would agree.
    """
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if within is None else within[f.name]
        out += with_null_flags(f.dataType, c) if isinstance(f.dataType, StructType) else [c]
        out.append(c.isNull())
    return out


def row_hash(schema: StructType) -> Column:
    """A 64-bit hash of a whole row, to recognise exact repeats of an event."""
    return F.xxhash64(*with_null_flags(schema))


def distinct_rows(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """``columns`` of ``df`` with exact repeated rows of ``df`` counted once.

    Equivalent to ``df.dropDuplicates().select(*columns)``, but only the
    needed columns and two independent hashes of the whole row (96 bits)
    travel through the shuffle, instead of every column (review comments can
    be tens of kilobytes). Two different rows are merged only if they agree
    on every needed column and on both hashes.
    """
    cols = with_null_flags(df.schema)
    hashed = df.select(*columns, F.xxhash64(*cols).alias("_h64"), F.hash(*cols).alias("_h32"))
    return hashed.dropDuplicates().drop("_h64", "_h32")
