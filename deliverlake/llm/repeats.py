"""Passages that already stand in an earlier document, removed word by word.

A window of ``WINDOW`` words is removed from a document when the same words
also start somewhere in a document with a smaller ``doc_id``. The search works
on lengths that double:

1. Windows of half the length. Of the half windows inside each full window
   only the one with the least hash is looked up; two equal full windows pick
   equal half windows, so nothing is missed, and only one word in thirteen
   costs a row. Half windows found in one text alone end here.
2. Full windows whose half window was repeated are looked up themselves,
   each with the smallest document that holds it.

Doubling ends at the full length, where the result is decided: a longer
repeated passage is a union of full windows. Whole copies are recognised by a
hash of all their words beforehand, so a large group of copies costs one text.

Defined results: null text has no words; a text shorter than a window stays;
rows without a ``doc_id`` stay and take nothing from others; repeated rows get
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from deliverlake.llm.frames import materialize, table

WINDOW = 50
HALF = WINDOW // 2
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_FACTS = StructType().add("text_key", LongType()).add("n_words", LongType()).add("kept_sha256", StringType()).add("halves", ArrayType(LongType()))
_OPEN = StructType().add("starts", ArrayType(IntegerType())).add("windows", ArrayType(LongType()))
_SUMMARY = StructType().add("n_removed", LongType()).add("kept_sha256", StringType())
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_key(found: list[bytes]) -> int:
    """A signed 64-bit hash of a whole word sequence."""
    return xxhash.xxh3_64_intdigest(b" ".join(found)) - (1 << 63)


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each window of ``length`` words, from prefix sums of a polynomial modulo 2**64."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(_FACTOR, n), dtype=np.uint64, out=sums[1:])
    mixed = (sums[length:] - sums[:-length]) * _powers(_INVERSE, n - length + 1)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _picked(halves: np.ndarray) -> np.ndarray:
    """For each full window, the position of the least half window inside it."""
    inside = WINDOW - HALF + 1
    if len(halves) < inside:
        return np.zeros(0, np.int64)
    views, step = np.lib.stride_tricks.sliding_window_view(halves, inside), 100_000
    return np.concatenate([np.argmin(views[i : i + step], axis=1) + np.arange(i, min(i + step, len(views))) for i in range(0, len(views), step)])


@F.arrow_udf(_FACTS)
def text_facts(texts: pa.Array) -> pa.Array:
    """Per text: its key, words, the hash of its words, and the half windows to look up."""
    rows = []
    for text in texts.to_pylist():
        found = (text or b"").split()  # on bytes, ASCII white space only
        halves = window_hashes(word_hashes(found), HALF) if len(found) >= WINDOW else np.zeros(0, np.uint64)
        rows.append((text_key(found), len(found), hashlib.sha256(b" ".join(found)).hexdigest(), halves[np.unique(_picked(halves))].view(np.int64)))
    key, n, sha, halves = zip(*rows) if rows else ((), (), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(key, pa.int64()), pa.array(n, pa.int64()), pa.array(sha, pa.string()), pa.array(halves, pa.list_(pa.int64()))],
        names=["text_key", "n_words", "kept_sha256", "halves"],
    )


@F.arrow_udf(_OPEN)
def open_windows(texts: pa.Array, keys: pa.Array, repeated: pa.Array) -> pa.Array:
    """The full windows of each text whose half window was found ``repeated``."""
    starts, windows = [], []
    for text, key, known in zip(texts.to_pylist(), keys.to_pylist(), repeated):
        found = (text or b"").split()
        if text_key(found) != key:  # another row with the same doc_id
            starts.append([])
            windows.append([])
            continue
        hashes = word_hashes(found)
        halves = window_hashes(hashes, HALF)
        at = np.flatnonzero(np.isin(halves[_picked(halves)].view(np.int64), known.values.to_numpy()))
        starts.append(at.astype(np.int32))
        windows.append(window_hashes(hashes, WINDOW)[at].view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(starts, pa.list_(pa.int32())), pa.array(windows, pa.list_(pa.int64()))], names=["starts", "windows"]
    )


def _covered(n: int, starts: np.ndarray) -> np.ndarray:
    """Which of ``n`` words a full window from ``starts`` covers."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.asarray(starts) + WINDOW, -1)
    return np.cumsum(edge[:n]) > 0


@F.arrow_udf(_SUMMARY)
def summary_after(texts: pa.Array, starts: pa.Array) -> pa.Array:
    removed, sha = [], []
    for text, at in zip(texts.to_pylist(), starts):
        found = text.split()
        gone = _covered(len(found), at.values.to_numpy())
        removed.append(int(gone.sum()))
        sha.append(hashlib.sha256(b" ".join([w for w, g in zip(found, gone.tolist()) if not g])).hexdigest())
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(sha)], names=["n_removed", "kept_sha256"])


def without_windows(text: str, starts: np.ndarray) -> str:
    """``text`` without the covered words and the white space that follows each of them."""
    begins = [m.start() for m in _WORD.finditer(text)]
    gone = _covered(len(begins), starts)
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
    begins.append(len(text))
    out, at = [], 0
    for first, after in zip(turns[::2], turns[1::2]):
        out.append(text[at : begins[first]])
        at = begins[after]
    return "".join([*out, text[at:]])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is known of every row, and where passages of earlier documents start.

    The first frame has ``doc_id, text_key, n_words, kept_sha256`` and
    ``copy``: whether the whole text also stands in an earlier document. The
    second has ``doc_id, text_key, text, starts`` for the other texts that hold
    repeated windows.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("binary").alias("text"))
    facts = materialize(rows.select("doc_id", text_facts("text").alias("f")).select("doc_id", "f.*"), "repeats-facts")

    firsts = facts.where(f"n_words >= {WINDOW}").groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    halves = facts.select("text_key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("text_key").alias("x"), F.max("text_key").alias("y")).where("x <> y").select("half")
    known = halves.join(shared, "half").groupBy("text_key").agg(F.collect_set("half").alias("repeated"))
    known = firsts.join(known, "text_key").where("first_id is not null")

    # Deterministic, it would run twice a row: for the filter below and again for its result, each in a Python process of its own.
    opened = open_windows.asNondeterministic()("text", "text_key", "repeated")
    touched = rows.join(known, rows["doc_id"] == known["first_id"]).select("doc_id", "text_key", "text", opened.alias("open"))
    touched = materialize(touched.where(F.size("open.starts") > 0), "repeats-windows")
    windows = touched.select("doc_id", "text_key", F.explode(F.arrays_zip("open.starts", "open.windows")).alias("w")).select(
        "doc_id", "text_key", F.col("w.starts").alias("start"), F.col("w.windows").alias("window")
    )
    holders = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    holders = holders.where("first_id < last_id").select("window", "first_id")
    starts = (
        windows.join(holders, "window")
        .where("doc_id > first_id")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("start").alias("starts"))
    )
    passages = touched.select("doc_id", "text_key", "text").join(starts, ["doc_id", "text_key"])
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("copy")
    known_rows = facts.join(firsts, "text_key", "left").select("doc_id", "text_key", "n_words", "kept_sha256", copy)
    return known_rows, passages


def removal_summary(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row."""
    rows, passages = repeated_passages(docs)
    cut = (
        passages.dropDuplicates(["doc_id", "text_key"])
        .select("doc_id", "text_key", summary_after("text", "starts").alias("cut"))
    )
    nothing = hashlib.sha256(b"").hexdigest()
    return rows.join(cut, ["doc_id", "text_key"], "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("cut.n_removed", F.lit(0).cast("long"))).alias("n_removed"),
        F.when(F.col("copy"), F.lit(nothing)).otherwise(F.coalesce("cut.kept_sha256", "kept_sha256")).alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` brought up to date.

    Every row stays; a whole copy of an earlier document keeps an empty text.
    """
    rows, passages = repeated_passages(docs)
    copies = rows.where("copy").select("doc_id", "text_key", F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW).alias("starts"))
    cuts = passages.select("doc_id", "text_key", "starts").unionByName(copies).dropDuplicates(["doc_id", "text_key"])
    # Rows may share a doc_id: the cuts of all their texts travel together, told apart by text.
    by_id = cuts.groupBy(F.col("doc_id").alias("cut_id")).agg(F.map_from_entries(F.collect_list(F.struct("text_key", "starts"))).alias("cuts"))
    joined = docs.join(by_id, docs["doc_id"] == by_id["cut_id"], "left")
    text = F.when(F.col("cuts").isNull(), docs["text"]).otherwise(_cut_text(docs["text"], F.map_keys("cuts"), F.map_values("cuts")))
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[columns[c].alias(c) if c in columns else docs[f"`{c}`"] for c in docs.columns])


@F.arrow_udf(StringType())
def _cut_text(texts: pa.Array, keys: pa.Array, starts: pa.Array) -> pa.Array:
    out = []
    for text, known, at in zip(texts.to_pylist(), keys.to_pylist(), starts):
        own = text_key(text.encode().split()) if text and known else None
        out.append(without_windows(text, at.values[known.index(own)].values.to_numpy()) if own in (known or ()) else text)
    return pa.array(out, pa.string())


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document already stand in earlier ones, and a hash of the rest."""
    return removal_summary(table(spark, root, "documents"))
