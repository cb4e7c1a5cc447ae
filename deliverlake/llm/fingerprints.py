"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in at most ``RADIUS`` bits are
linked; a group is everything reachable over such links. The search is exact:

1. Equal fingerprints are one vertex, so copies cost nothing further.
2. Cut into ``CHUNKS`` pieces, two fingerprints within the radius agree on at
   least two of them. Every pair of pieces is a bucket key, so each link is
   inside some bucket. A bucket above ``BLOCK`` members is dealt out as pairs
   of blocks, which bounds what a task holds without losing a comparison.
3. Inside a block, fingerprints are stored as 64 vertical bit planes: one word
   operation then updates the distances to 64 fingerprints. Distances are
   carry-save counters, and words whose 64 distances have all passed the
   radius are abandoned. A block emits a spanning forest of its links, never
   all pairs.
4. The forests meet in a distributed connected-components job.

Defined results: text without words (null, empty, blank) has fingerprint zero,
which is linked like any other; rows without a ``doc_id`` get a group but never
name one; repeated rows share a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from deliverlake.llm.components import connected_components
from deliverlake.llm.frames import materialize, table

SHINGLE_WORDS = 4
RADIUS = 4
CHUNKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
BLOCK = 8192
_SEED = 42
_SLICE = 1 << 16


def simhash(text: bytes) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text."""
    found = text.lower().split()  # on bytes, both know ASCII only
    if not found:
        return 0
    joined, size = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(size + 1) - 1
    starts = (ends - size).tolist()
    ends = ends[min(SHINGLE_WORDS, len(found)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), _SLICE):
        hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts[at : at + _SLICE], ends[at : at + _SLICE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([simhash(t or b"") for t in texts.to_pylist()], pa.int64())


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """(64, words): bit ``i`` of plane ``b``, word ``w`` is bit ``b`` of print ``64 w + i``."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def lanes_within(query: np.ndarray, planes: np.ndarray, word: np.ndarray, lanes: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For comparison k, the bits of ``lanes[k]`` whose print in ``word[k]`` is near ``query[k]``.

    The distances live in three bit-sliced counter digits and an overflow bit
    (so ``radius`` is below 8). Two planes enter at a time through a full adder.
    """
    out, live = np.zeros_like(lanes), np.flatnonzero(lanes)
    one, two, four, over = np.zeros((4, len(live)), np.uint64)
    query, word, lanes = query[live], word[live], lanes[live]
    for b in range(0, 64, 2):
        x, y = (planes[c][word] ^ (np.uint64(0) - ((query >> np.uint64(c)) & np.uint64(1))) for c in (b, b + 1))
        half = one ^ x
        carry = (one & x) | (half & y)
        one = half ^ y
        up = two & carry
        two = two ^ carry
        over |= four & up
        four = four ^ up
        if b % 8 == 6:
            beyond, equal = over.copy(), ~over
            for digit, bit in ((four, 4), (two, 2), (one, 1)):
                if radius & bit:
                    equal &= digit
                else:
                    beyond |= equal & digit
                    equal &= ~digit
            lanes = lanes & ~beyond
            keep = lanes != 0
            if not keep.all():
                live, query, word, lanes = live[keep], query[keep], word[keep], lanes[keep]
                one, two, four, over = one[keep], two[keep], four[keep], over[keep]
    out[live] = lanes
    return out


class _Forest:
    """Joins rows and remembers the joins that mattered."""

    def __init__(self, n: int):
        self.label, self.links = np.arange(n), []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        differ = self.label[a] != self.label[b]
        a, b = a[differ], b[differ]
        if not len(a):
            return
        pairs, first = np.unique(np.stack([self.label[a], self.label[b]]), axis=1, return_index=True)
        for x, y, i in zip(*pairs.tolist(), first.tolist()):
            x, y = top(x), top(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
                self.links.append((a[i], b[i]))
        for x in parent:
            parent_of_x = top(x)
            self.label[self.label == x] = parent_of_x


def _lane_pairs(row: np.ndarray, word: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    k, lane = np.nonzero(bits)
    return row[k], word[k] * 64 + lane


def link_groups(prints: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index pairs that span the links inside each group of ``prints``.

    ``starts`` has the first index of every group. Groups of up to 64 are all
    compared at once, one word of lanes each; larger ones run in slices of
    queries that skip lanes they are already joined to.
    """
    size = np.diff(np.append(starts, len(prints)))
    links = []
    few = (size > 1) & (size <= 64)
    if few.any():
        row = np.repeat(starts[few], size[few]) + _ramp(size[few])
        slot = np.repeat(np.arange(few.sum()), size[few])
        padded = np.zeros((few.sum(), 64), np.uint64)
        padded[slot, _ramp(size[few])] = prints[row]
        later = np.repeat(size[few], size[few]) - _ramp(size[few]) - 1  # compare each pair once
        lanes = ((np.uint64(1) << later.astype(np.uint64)) - np.uint64(1)) << np.minimum(_ramp(size[few]) + 1, 63).astype(np.uint64)
        near = lanes_within(prints[row], bit_planes(padded.ravel()), slot, lanes)
        hit = np.flatnonzero(near)
        a, b = _lane_pairs(row[hit], slot[hit], near[hit])
        links.append(np.stack([a, starts[few][b // 64] + b % 64]))
    for start, n in zip(starts[size > 64], size[size > 64]):
        own = np.zeros(-(-n // 64) * 64, np.uint64)
        own[:n] = prints[start : start + n]
        planes, forest = bit_planes(own), _Forest(n)
        for at in range(0, n, 256):
            ask = np.arange(at, min(at + 256, n))
            open_ = np.zeros((len(ask), len(own)), np.uint8)
            open_[:, :n] = forest.label[ask][:, None] != forest.label
            lanes = np.packbits(open_, axis=1, bitorder="little").view(np.uint64).ravel()
            row, word = np.repeat(ask, len(own) // 64), np.tile(np.arange(len(own) // 64), len(ask))
            near = lanes_within(own[row], planes, word, lanes)
            hit = np.flatnonzero(near)
            for part in np.array_split(hit, len(hit) // 4096 + 1):
                forest.join(*_lane_pairs(row[part], word[part], near[part]))
        if forest.links:
            links.append(start + np.array(forest.links, np.int64).T)
    return np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0..n-1 for every n, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside the groups of (bucket, tile), which arrive one after the other."""
    rest = np.zeros((3, 0), np.int64)

    def links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        a, b = link_groups(rows[2].astype(np.uint64), starts)
        return pa.record_batch({"a": rows[2][a], "b": rows[2][b]})

    for batch in batches:
        rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        starts = np.flatnonzero(np.append(True, (rest[:2, 1:] != rest[:2, :-1]).any(axis=0)))
        if len(starts) > 1:  # the last group may go on
            yield links(rest[:, : starts[-1]], starts[:-1])
            rest = rest[:, starts[-1] :]
    if rest.shape[1]:
        yield links(rest, np.zeros(1, np.int64))


def _buckets(fp: Column) -> Column:
    piece = [F.shiftrightunsigned(fp, at).bitwiseAND((1 << n) - 1) for at, n in CHUNKS]
    return F.array(
        *[
            F.shiftleft(piece[i], 11).bitwiseOR(piece[j]).bitwiseOR(k << 22)
            for k, (i, j) in enumerate(combinations(range(len(CHUNKS)), 2))
        ]
    )


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints ``fp`` within the radius."""
    keys = prints.select("fp", F.explode(_buckets(F.col("fp"))).alias("bucket"))
    large = keys.groupBy("bucket").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks)
    tile = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.shiftleft(F.least(own, other), 32).bitwiseOR(F.greatest(own, other)),
    )
    dealt = keys.join(large, "bucket", "left").select("bucket", F.explode(tile).alias("tile"), "fp")
    return (
        dealt.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(_link_sorted, "a long, b long")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_key, fp, root, component_id`` for every row.

    The group is named by its smallest ``doc_id``; ``root`` tells groups apart
    even where rows of two groups share that id. ``text_key`` is a hash of the text.
    """
    printed = materialize(
        docs.select(
            docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_key"), fingerprint(docs[text].cast("binary")).alias("fp")
        ),
        "fingerprints",
    )
    prints = printed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    stars = connected_components(fingerprint_links(prints.select("fp")))
    rooted = prints.join(stars, prints.fp == stars.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return printed.join(rooted.join(named, "root").select("fp", "root", "component_id"), "fp").select(
        "doc_id", "text_key", "fp", "root", "component_id"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    Of several rows with that id in one group one stays; a row of another group
    stays even if it has the same id. A row without an id stays only for a group
    in which no row has one.
    """
    named = near_duplicates(docs).where("doc_id <=> component_id")
    first = named.groupBy("root").agg(F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"))
    # Without nulls in the keys, the rows stay where the join put them and need no second shuffle.
    key = lambda doc_id: {"id": F.coalesce(doc_id.cast("string"), F.lit("")), "no_id": doc_id.isNull()}
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        F.xxhash64(docs["text"]).alias("text_key"),
        *[c.alias(name) for name, c in key(docs["doc_id"]).items()],
    )
    on = ["text_key", "id", "no_id"]
    return rows.join(first.withColumns(key(F.col("first_id"))), on, "left_semi").dropDuplicates(on).select("doc.*")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
