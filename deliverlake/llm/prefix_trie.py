"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of turns with which at least one conversation
begins. The trie is put together in these steps:

1. Turns become two hashes and a size; texts go no further. Two combined hashes
   of a conversation's first d turns are the key of its node at depth d.
2. Equal conversations become one path with a count. Paths are dealt out in key
   order, so that those with a common beginning mostly meet in one task.
3. Each task builds a z-fast trie of its paths. Chains of turns without a branch
   are one node, which a hash table holds under its handle: the key at the depth,
   among those the node covers, that the highest power of two divides. A search
   that tries such depths first finds where a path leaves the trie in steps that
   grow with the logarithm of its length. Paths are inserted batch by batch.
4. The chains are expanded to one row for each depth. Rows of one node from
   several tasks add up, so it never matters which task a path went to.

No conversation is ever held whole: paths are cut into stretches of ``STRETCH``
turns, and a stretch hangs from the node that the one before it ends in. A task's
trie is handed on once it holds ``TRIE_STEPS`` turns.

Defined results: a null turn number comes first; turns with equal numbers follow
in the order of role and text (its first 64 characters, then its hash); null roles
and texts count as empty; repeated rows are turns of their own; rows without a
conversation are left out; no conversations give a root without members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlake.llm.frames import materialize

STRETCH = 1024
TRIE_STEPS = 2_000_000
#: Conversation ids joined to one text before they are hashed.
JOINED_IDS = 8192
_ORDER = ["turn", "role", "opening", "a", "b"]
_KEY = ["x", "y"]


def turn_keys(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, opening, a, b, n_bytes`` of every turn: all that the trie needs."""
    role, text = (F.coalesce(conversations[c], F.lit("")) for c in ("role", "text"))
    return conversations.where(conversations["conv_id"].isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.left(text, F.lit(64)).alias("opening"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (as from ``turn_keys``) with ``depth``, their place in the conversation from 1.

    Turns are dealt out in order, so that a conversation of any length spreads
    over many tasks; each task then counts on from those before it.
    """
    copy = turns.withColumn("copy", F.monotonically_increasing_id())  # tells equal rows apart
    dealt = copy.repartitionByRange("conv_id", *_ORDER, "copy").withColumn("part", F.spark_partition_id())
    dealt = materialize(dealt, "ordered-turns")
    inside = Window.partitionBy("conv_id", "part")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("conv_id", "part").count()
    base = counts.select("conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    placed = dealt.withColumn("at", F.row_number().over(inside.orderBy(*_ORDER, "copy"))).join(base, ["conv_id", "part"])
    return placed.withColumn("depth", F.col("base") + F.col("at")).select(*turns.columns, "depth")


def prefix_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, stretch, depth, x, y, n_bytes``: the key of each conversation's first ``depth`` turns."""
    placed = number_turns(turns).withColumn("stretch", F.floor((F.col("depth") - 1) / STRETCH))
    hashes = {k: F.xxhash64(F.lit(seed), "a", "b", "depth") for seed, k in enumerate(_KEY)}
    steps = placed.select("conv_id", "stretch", "depth", "n_bytes", *[h.alias(k) for k, h in hashes.items()])
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = steps.groupBy("conv_id", "stretch").agg(*[F.bit_xor(k).alias(k) for k in _KEY])
    start = whole.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(k).over(before), F.lit(0)).alias(f"start_{k}") for k in _KEY])
    keys = [F.bit_xor(k).over(within).bitwiseXOR(F.col(f"start_{k}")).alias(k) for k in _KEY]
    return steps.join(start, ["conv_id", "stretch"]).select("conv_id", "stretch", "depth", "n_bytes", *keys)


class Path:
    """A stretch of a conversation: keys and sizes of its depths ``low + 1`` to ``high``."""

    __slots__ = ("low", "high", "x", "y", "n_bytes", "start")

    def __init__(self, low: int, x: list[int], y: list[int], n_bytes: list[int], start: tuple[int, int]):
        self.low, self.high, self.x, self.y, self.n_bytes, self.start = low, low + len(x), x, y, n_bytes, start

    def key(self, depth: int) -> tuple[int, int]:
        at = depth - self.low - 1
        return (self.x[at], self.y[at]) if at >= 0 else self.start


class Chain:
    """A compacted node: the depths ``low + 1`` to ``high`` of ``path``, which no other path leaves in between."""

    __slots__ = ("low", "high", "path", "above", "n_convs", "first")

    def __init__(self, low: int, high: int, path: Path, above: Chain | None):
        self.low, self.high, self.path, self.above = low, high, path, above
        self.n_convs, self.first = 0, None

    def add(self, n_convs: int, first: int) -> None:
        self.n_convs += n_convs
        self.first = first if self.first is None else min(first, self.first)

    def handle(self) -> tuple[int, int]:
        return self.path.key(fattest(self.low, self.high))


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie whose nodes are found through their handles."""

    def __init__(self):
        self.handles: dict[tuple[int, int], Chain] = {}
        #: By the key of their first depth.
        self.chains: dict[tuple[int, int], Chain] = {}
        self.steps = 0

    def _put(self, chain: Chain) -> None:
        self.handles[chain.handle()] = chain
        self.chains[chain.path.key(chain.low + 1)] = chain

    def exit(self, path: Path) -> tuple[Chain | None, Chain | None]:
        """The last node that ``path`` passes whole, and the one inside which it leaves the trie."""
        passed, low, high = None, path.low, path.high
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path.key(depth))
            if found is None:
                high = depth - 1
            elif self._passes(path, found):
                passed, low = found, found.high
            else:
                return found.above, found
        inside = self.chains.get(path.key(low + 1)) if low < path.high else None
        return passed, inside

    @staticmethod
    def _passes(path: Path, chain: Chain) -> bool:
        return chain.high <= path.high and path.key(chain.high) == chain.path.key(chain.high)

    def insert(self, path: Path, n_convs: int, first: int) -> None:
        passed, inside = self.exit(path)
        low = passed.high if passed else path.low
        if inside is not None:
            common, beyond = low + 1, min(inside.high, path.high)
            while common < beyond:
                middle = (common + beyond + 1) // 2
                if path.key(middle) == inside.path.key(middle):
                    common = middle
                else:
                    beyond = middle - 1
            del self.handles[inside.handle()]
            passed = Chain(inside.low, common, inside.path, inside.above)
            inside.low, inside.above, low = common, passed, common
            self._put(passed)
            self._put(inside)
        if low < path.high:
            passed = Chain(low, path.high, path, passed)
            self._put(passed)
            self.steps += path.high - low
        passed.add(n_convs, first)

    def expand(self) -> pa.RecordBatch:
        """One row for each depth of each node."""
        chains = sorted(self.chains.values(), key=lambda c: -c.low)
        for c in chains:
            if c.above is not None:
                c.above.add(c.n_convs, c.first)
        part = lambda name: [v for c in chains for v in getattr(c.path, name)[c.low - c.path.low : c.high - c.path.low]]
        above = [c.path.key(d) for c in chains for d in range(c.low, c.high)]
        length = [c.high - c.low for c in chains]
        spread = lambda values: np.repeat(np.array(values, np.int64), length)
        depth = [d for c in chains for d in range(c.low + 1, c.high + 1)]
        columns = [part("x"), part("y"), depth, [k[0] for k in above], [k[1] for k in above], part("n_bytes")]
        columns += [spread([c.n_convs for c in chains]), spread([c.first for c in chains])]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], _NODE)


_NODE = ["x", "y", "depth", "above_x", "above_y", "n_bytes", "n_convs", "conv_id"]


def _tries(batches: Iterator[pa.RecordBatch], held: int) -> Iterator[pa.RecordBatch]:
    """The expanded tries of one task's paths, each handed on when it has ``held`` turns."""
    trie = ZFastTrie()
    for batch in batches:
        steps, row = batch["steps"], {c: batch[c].to_pylist() for c in ("low", "start_x", "start_y", "n_convs", "conv_id")}
        _, n_bytes, x, y = (c.to_pylist() for c in steps.flatten().flatten())
        end = 0
        for i, size in enumerate(pc.list_value_length(steps).to_pylist()):
            at, end = end, end + size
            path = Path(row["low"][i], x[at:end], y[at:end], n_bytes[at:end], (row["start_x"][i], row["start_y"][i]))
            trie.insert(path, row["n_convs"][i], row["conv_id"][i])
        if trie.steps >= held:
            yield trie.expand()
            trie = ZFastTrie()
    yield trie.expand()


def trie_nodes(prefixes: DataFrame) -> DataFrame:
    """``x, y, depth, above_x, above_y, n_bytes, n_convs, conv_id`` of every node below the root.

    ``above_*`` is the key of the node above, ``n_bytes`` the size of the last
    turn's text, ``conv_id`` the smallest conversation that begins with the node.
    """
    step = F.struct("depth", "n_bytes", *_KEY)
    stretches = prefixes.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    # The key at the start of a stretch is the one at the end of the stretch before it.
    before = Window.partitionBy("conv_id").orderBy("stretch")
    last = F.element_at("steps", -1)
    starts = [F.coalesce(F.lag(last[k]).over(before), F.lit(0)).alias(f"start_{k}") for k in _KEY]
    stretches = stretches.select("*", *starts, *[last[k].alias(f"end_{k}") for k in _KEY])
    paths = stretches.groupBy("stretch", "end_x", "end_y").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("steps", "start_x", "start_y")]
    )
    opening = [F.get("steps", F.lit(i))["x"] for i in range(4)]
    dealt = paths.repartitionByRange("stretch", "start_x", *opening, "end_x").select(
        (F.col("stretch") * STRETCH).alias("low"), "start_x", "start_y", "n_convs", "conv_id", "steps"
    )
    held = TRIE_STEPS
    parts = dealt.mapInArrow(lambda batches: _tries(batches, held), ", ".join(f"{c} long" for c in _NODE))
    return parts.groupBy(*_KEY).agg(
        *[F.first(c).alias(c) for c in ("depth", "above_x", "above_y", "n_bytes")],
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
    )


def _with_above(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``above_conv_id``, the ``conv_id`` of the node above.

    A node with more than a thousandth of all nodes right below it is broadcast;
    there are fewer than a thousand of them.
    """
    named = nodes.select(F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("above_conv_id"), "n_children")
    busy = F.col("n_children") > max(1, nodes.count() // 1000)
    many, few = (named.where(c).drop("n_children") for c in (busy, ~busy))
    on = ["above_x", "above_y"]
    return nodes.join(F.broadcast(many), on).unionByName(nodes.join(F.broadcast(many), on, "left_anti").join(few, on, "left"))


def subtree_sums(prefixes: DataFrame, nodes: DataFrame, values: list[str]) -> DataFrame:
    """``x, y`` and the sums of ``values`` over each node and all below it.

    A node's values travel with the conversation that names it, whose path leads
    through all nodes above: each gets what the path still has to come.
    """
    steps = prefixes.join(nodes.select("conv_id", "depth", *values), ["conv_id", "depth"], "left")
    down = Window.partitionBy("conv_id", "stretch").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    whole = steps.groupBy("conv_id", "stretch").agg(*[F.sum(v).alias(v) for v in values])
    rest = whole.select("conv_id", "stretch", *[F.coalesce(F.sum(v).over(later), F.lit(0)).alias(f"later_{v}") for v in values])
    here = steps.join(rest, ["conv_id", "stretch"]).select(
        *_KEY, *[(F.coalesce(F.sum(v).over(down), F.lit(0)) + F.col(f"later_{v}")).alias(v) for v in values]
    )
    return here.where(" or ".join(f"{v} > 0" for v in values)).groupBy(*_KEY).agg(*[F.sum(v).alias(v) for v in values])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node in which each conversation ends.

    ``turns`` comes from ``turn_keys``. ``conversations`` names all conversations
    by ``conv_id`` where some have no turns. Nodes have their key ``x, y``,
    ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes``;
    the last two are sums over the node and all below it, of nodes without
    children and of text bytes that need not be stored or computed again. Ends
    have ``conv_id, x, y``.
    """
    prefixes = materialize(prefix_keys(turns), "conversation-prefixes")
    ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "depth").alias("end"))
    ends = materialize(ids.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(F.col("end")[k], F.lit(0)).alias(k) for k in _KEY]), "conversation-ends")

    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(
        zero.alias("x"), zero.alias("y"), zero.alias("depth"), none.alias("above_x"), none.alias("above_y"), zero.alias("n_bytes"), "n_convs", "conv_id"
    )
    nodes = materialize(trie_nodes(prefixes).unionByName(root), "trie-nodes")
    children = nodes.groupBy(F.col("above_x").alias("x"), F.col("above_y").alias("y")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, _KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    counted = materialize(
        counted.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_bytes", (F.col("n_convs") - 1) * F.col("n_bytes")),
        "trie-counts",
    )
    values = ["n_leaves", "saved_bytes"]
    inner = counted.where("depth > 0")
    sums = subtree_sums(prefixes, inner, values)
    # The root has no text and lies on every path.
    top = inner.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values]).select(zero.alias("x"), zero.alias("y"), F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_bytes")
    out = _with_above(counted.drop(*values)).join(sums.unionByName(top), _KEY, "left")
    columns = ["conv_id", "depth", F.col("above_conv_id").alias("parent_conv_id"), "n_convs", "n_children"]
    return out.select(*_KEY, *columns, *[F.coalesce(v, F.lit(0)).alias(v) for v in values]), ends


def _join_ids(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Ids that follow each other in one node, joined by commas, at most ``most`` at a time."""
    for batch in batches:
        keys = np.stack([batch["x"].to_numpy(), batch["y"].to_numpy()])
        new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        cuts = np.union1d(np.concatenate([[0], new]), np.arange(0, batch.num_rows, most)) if batch.num_rows else []
        ids = batch["conv_id"].to_pylist()
        stops = [*cuts[1:], len(ids)]
        yield pa.RecordBatch.from_pylist(
            [{"x": int(keys[0, a]), "y": int(keys[1, a]), "first": ids[a], "ids": ",".join(map(str, ids[a:b]))} for a, b in zip(cuts, stops)],
            pa.schema([("x", pa.int64()), ("y", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]),
        )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, running = None, None
    row = lambda: pa.record_batch({"x": [key[0]], "y": [key[1]], "ends_sha256": [running.hexdigest()]})
    for batch in batches:
        for x, y, ids in zip(*(batch[c].to_pylist() for c in ("x", "y", "ids"))):
            if (x, y) == key:
                running.update(b"," + ids.encode())
                continue
            if key is not None:
                yield row()
            key, running = (x, y), hashlib.sha256(ids.encode())
    if key is not None:
        yield row()


def end_digests(ends: DataFrame) -> DataFrame:
    """``x, y, ends_sha256``: a digest of the ascending ids of the conversations that end in a node.

    A digest can only be taken in order. The ids of a node with very many
    conversations are sorted and joined to longer texts in many tasks; one task
    then runs over these texts, holding one at a time.
    """
    joined = ends.repartitionByRange(*_KEY, "conv_id").sortWithinPartitions(*_KEY, "conv_id")
    most = JOINED_IDS
    texts = joined.select(*_KEY, "conv_id").mapInArrow(lambda batches: _join_ids(batches, most), "x long, y long, first long, ids string")
    return texts.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(_digest, "x long, y long, ends_sha256 string")


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie with ``ends_sha256``, the digest of the conversations that end in them."""
    nodes, ends = build_trie(turns, conversations)
    empty = hashlib.sha256(b"").hexdigest()
    found = nodes.join(end_digests(ends), _KEY, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(empty)))
    return found.withColumnRenamed("saved_bytes", "saved_tokens").drop(*_KEY)
