"""Small DataFrame helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.session import run_folder

#: ASCII white space; everything else belongs to a word.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but computes ``df`` once and leaves
    columnar files that later reads can prune. A lost executor loses nothing.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once a row however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The white-space separated words of ``text``; none for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


#: Tables of up to this many rows are broadcast (rows of a short key and a few numbers, so tens of MB).
BROADCAST_ROWS = 200_000
#: Tasks that one key is spread over when a table has more rows than that.
SALTS = 32


def join_checked(rows: DataFrame, facts: DataFrame, on: str, spread: list[str], how: str = "left", limit: int | None = None) -> DataFrame:
    """``rows`` joined to ``facts``, which has one row for each value of ``on``, however often that value occurs in ``rows``.

    ``facts`` is counted first (so it should be written already) and broadcast
    if small. Otherwise both meet on salted keys: ``spread`` names columns of
    ``rows`` that differ within a key. That join is a sort-merge join by name:
    Spark judges ``facts`` by the size of its files, which compress well, and
    would else broadcast all its salted copies.
    """
    if facts.count() <= (BROADCAST_ROWS if limit is None else limit):
        return rows.join(F.broadcast(facts), on, how)
    copies = facts.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(*spread), F.lit(SALTS))).join(copies.hint("merge"), [on, "salt"], how).drop("salt")
