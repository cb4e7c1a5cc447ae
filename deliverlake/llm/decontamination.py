"""Benchmark items that stand in training documents, found within an edit distance.

A document holds an item when some run of its words is at most ``MAX_EDITS``
(a fifth) of the item's words away from it. Per block of items and for every
document:

1. Only places near shared short runs of words are looked at: three words, or
   two for items under eight words. An item and a copy with that few edits share
   a number of such runs that follows from its length, so this leaves out
   nothing that could match.
2. Windows of the item's size at those places are embedded by a random walk: a
   pointer moves along the words, and the word under it decides by a random
   bit whether it advances. Equal words bring two walks back in step after an
   insertion or deletion, which turns edit distance into Hamming distance. A
   few positions of the walk are the window's hash; ``WALKS`` walks with other
   bits and positions bring near copies together with the wanted recall.
3. A window that shares a hash with an item is compared exactly: the least edit
   distance between the item and any run of words around the window.

Items so short that a fifth of their words is less than one edit are looked up
as exact sequences of words.

Documents are read once per block of items and never shuffled. A block is
bounded in words. Its matches are written and its index is taken back from the
tasks before the next block, so what they hold does not grow with the benchmark. Words are compared in lower case and without punctuation. In scripts
written without spaces, such as Chinese, Japanese and Thai, each character
counts as a word.

Defined results: null texts and texts without words hold nothing and are held by
nothing; equal items are all reported; repeated rows get equal results; an empty
table on either side gives an empty result.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from deliverlake.llm.frames import materialize, table

MAX_EDITS = 0.2
WALKS = 32
SAMPLED = 2
BLOCK_WORDS = 1_000_000

_FILTER_BITS = 22
#: Characters of scripts without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0ece\u0ed0-\u0edf\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u17e0-\u17e9"
    "\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U000323af"
)
_WORD = re.compile(r"\w+")
_CHARACTER = re.compile(f"[{_UNSPACED}]")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_MATCH = ArrayType(
    StructType().add("item", IntegerType()).add("first_word", IntegerType()).add("n_words", IntegerType()).add("edits", IntegerType())
)


def word_hashes(text: str | None) -> np.ndarray:
    text = (text or "").lower().replace("_", " ")
    spaced = text.isascii() or not _CHARACTER.search(text)
    found = (_WORD if spaced else _WORD_OR_CHARACTER).findall(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def _sequences(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """A hash of every ``n_words`` words in a row, by the place of the first."""
    count = max(0, len(hashes) - n_words + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n_words):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count])
    return out


def allowed_edits(n_words: int) -> int:
    return int(n_words * MAX_EDITS)


def run_words(n_words: int) -> int:
    """Length of the runs that an item of ``n_words`` shares with every copy within its edits."""
    return 2 if n_words < 8 else 3


def walk_hashes(windows: np.ndarray, n_words: int) -> np.ndarray:
    """(WALKS, windows): hashes of random-walk embeddings of equally long windows, one per row."""
    steps, count = 3 * n_words, len(windows)
    rng = np.random.default_rng(n_words)  # items and windows of one size share bits and positions
    salts = rng.integers(1, 1 << 63, (steps, WALKS), np.uint64)
    # Positions early in the walk: later ones are rarely in step again.
    taken = rng.integers(0, n_words, (WALKS, SAMPLED))
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
    at, rows = np.zeros((WALKS, count), np.int64), np.arange(count)
    out = np.repeat(np.arange(1, WALKS + 1, dtype=np.uint64)[:, None], count, axis=1)
    for step in range(int(taken.max()) + 1):
        word = padded[rows, np.minimum(at, n_words)]
        for k in range(SAMPLED):
            here = taken[:, k] == step
            out[here] = _mix(out[here] * np.uint64(0x9E3779B97F4A7C15) + word[here] + np.uint64(k))
        at += (_mix(word ^ salts[step][:, None]) >> np.uint64(63)).astype(np.int64)
    return out


def least_edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The least edit distance of ``item`` to any run of ``words``, and the run's start and end."""
    columns = np.arange(len(words) + 1)
    cost, start = np.zeros(len(words) + 1, np.int64), columns.copy()
    for i, word in enumerate(item):
        # The start of the run travels in the low digits, so one minimum keeps both.
        packed = cost * (1 << 32) + start
        best = packed + (1 << 32)
        best[1:] = np.minimum(best[1:], packed[:-1] + ((words != word).astype(np.int64) << 32))
        best = np.minimum.accumulate(best - (columns << 32)) + (columns << 32)
        cost, start = best >> 32, best & 0xFFFFFFFF
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class _SharedRuns:
    """Finds windows that share enough runs of ``length`` words with one of the items ``used``."""

    def __init__(self, length: int, items: list[np.ndarray], used: list[int]):
        self.length, self.size = length, np.array([len(x) for x in items])
        runs = [_sequences(items[i], length) for i in used]
        run = np.concatenate(runs)
        order = np.argsort(run, kind="stable")
        self.run = run[order]
        self.item = np.concatenate([np.full(len(r), i) for i, r in zip(used, runs)])[order]
        self.at = np.concatenate([np.arange(len(r)) for r in runs])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.run & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def windows(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """Starts of the windows by their size."""
        runs = _sequences(words, self.length)
        hit = np.flatnonzero(self.filter[runs & np.uint64((1 << _FILTER_BITS) - 1)])
        first, last = np.searchsorted(self.run, runs[hit], "left"), np.searchsorted(self.run, runs[hit], "right")
        hit, first, n = hit[last > first], first[last > first], (last - first)[last > first]
        if not len(hit):
            return {}
        which = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        start, size = np.repeat(hit, n) - self.at[which], self.size[self.item[which]]
        edits = (size * MAX_EDITS).astype(np.int64)
        # Each edit breaks at most as many runs as a run has words; the rest lie within the window, give or take the edits.
        inside = np.searchsorted(hit, start + size + edits) - np.searchsorted(hit, start - edits)
        enough = inside >= np.maximum(1, size - (self.length - 1) - self.length * edits)
        start, size = np.clip(start[enough], 0, np.maximum(0, len(words) - size[enough])), size[enough]
        return {int(k): np.unique(start[size == k]) for k in np.unique(size)}


class ItemIndex:
    """One block of items, as a task needs it."""

    def __init__(self, texts: list[str]):
        self.items = [word_hashes(t) for t in texts]
        by_size: dict[int, list[int]] = {}
        for i, x in enumerate(self.items):
            by_size.setdefault(len(x), []).append(i)
        self.by_hash: dict[int, dict[int, list[int]]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        near: dict[int, list[int]] = {}
        for n, same in by_size.items():
            if allowed_edits(n):
                near.setdefault(run_words(n), []).extend(same)
                hashes = self.by_hash.setdefault(n, {})
                for column, i in zip(walk_hashes(np.stack([self.items[i] for i in same]), n).T.tolist(), same):
                    for h in column:
                        hashes.setdefault(h, []).append(i)
            elif n:
                exact = self.short.setdefault(n, {})
                for i in same:
                    exact.setdefault(int(_sequences(self.items[i], n)[0]), []).append(i)
        self.shared = [_SharedRuns(length, self.items, used) for length, used in near.items()]
        self.short_keys = {n: np.array(sorted(same), np.uint64) for n, same in self.short.items()}

    def _exact(self, words: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """The first place of each short item that stands in ``words`` word for word."""
        best = {}
        for n, keys in self.short_keys.items():
            here = _sequences(words, n)
            at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, here), len(keys) - 1)] == here)
            found, first = np.unique(here[at], return_index=True)
            for key, start in zip(found.tolist(), at[first].tolist()):
                best.update({item: (0, start, n) for item in self.short[n][key]})
        return best

    def find(self, text: str | None) -> list[dict]:
        """The items in ``text``, each at its best place."""
        words = word_hashes(text)
        best = self._exact(words)
        for n, starts in (found for shared in self.shared for found in shared.windows(words).items()):
            padded = np.concatenate([words, np.zeros(n, np.uint64)])
            hashes, slack, places = self.by_hash[n], allowed_edits(n), {}
            for at in range(0, len(starts), 1024):
                part = starts[at : at + 1024]
                for start, column in zip(part.tolist(), walk_hashes(padded[part[:, None] + np.arange(n)], n).T.tolist()):
                    for item in {i for h in column for i in hashes.get(h, ())}:
                        places.setdefault(item, []).append(start)
            for item, found in places.items():
                # Overlapping windows are compared in one go, in stretches of at most 64 windows' length.
                found = np.array(found)
                apart = (np.diff(found) > n) | (np.diff(found // (64 * n)) > 0)
                for near in np.split(found, np.flatnonzero(apart) + 1):
                    low = max(0, int(near[0]) - slack)
                    edits, first, end = least_edits(self.items[item], words[low : near[-1] + n + slack])
                    if edits <= slack and (edits, low + first) < best.get(item, (slack + 1, 0))[:2]:
                        best[item] = (edits, low + first, end - first)
                    if item in best and best[item][0] == 0:
                        break
        return [{"item": i, "first_word": a, "n_words": n, "edits": e} for i, (e, a, n) in sorted(best.items())]


def _matches(docs: DataFrame, texts: list[str]) -> DataFrame:
    """``doc_id, m`` for every match of one block of items, written so that the block's index can go."""
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(texts))

    @F.arrow_udf(_MATCH)
    def found(column: pa.Array) -> pa.Array:
        fields = pa.struct([(name, pa.int32()) for name in _MATCH.elementType.names])
        return pa.array([index.value.find(t) for t in column.to_pylist()], pa.list_(fields))

    written = materialize(docs.select("doc_id", F.explode(found("text")).alias("m")), "benchmark-matches")
    index.destroy()
    return written


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, edits`` for each item of ``items`` in each document.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.
    ``first_word`` counts from 0.
    """
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    # About six characters make a word, unless each is one.
    characters = F.length(F.regexp_replace("text", f"[^{_UNSPACED}]", ""))
    size = items.agg(F.sum(F.length("text") + 5 * characters)).first()[0] or 0
    blocks = math.ceil((size + 1) / (6 * BLOCK_WORDS))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)))
    out = None
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).orderBy("item_id", "text").collect()
        names = F.array(*[F.lit(r.item_id).cast("long") for r in rows]) if rows else F.array().cast("array<long>")
        found = _matches(docs, [r.text for r in rows]).select(
            "doc_id", names[F.col("m.item")].alias("item_id"), "m.first_word", "m.n_words", "m.edits"
        )
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item.

    Rows are told apart by ``doc_id`` and text, so a clean row stays even if a
    contaminated one has its ``doc_id``.
    """
    keyed = docs.select(F.struct(F.col("doc_id"), F.xxhash64("text").alias("key")).alias("doc_id"), "text")
    held = materialize(find_items(keyed, items).select("doc_id.*").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(held["doc_id"]) & (F.xxhash64(docs["text"]) == held["key"])
    return docs.join(held, same, "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items in every document, with their place and number of edits."""
    return find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
