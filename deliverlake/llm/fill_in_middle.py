"""Documents rearranged so that a model learns to fill in their middle.

A document is cut at two line ends into prefix, middle and suffix, and written
with a marker before each part: ``psm`` (prefix, suffix, middle) or ``spm``
(suffix, prefix, middle). Which line ends, and which form, follows from a hash of
the seed and the document's id, so every run and every attempt of a task makes
the same cuts.

The line ends of a document are kept the way Roaring bitmaps keep sets. Each
block of 65,536 characters has a container of the smallest fitting kind (a sorted
array, a bitmap or runs), and the containers have cumulative counts. The k-th
line end is then found by searching these counts and selecting inside one
container, so a long text costs little more than one pass over it.

Defined results: null text counts as empty; a text that is empty or holds a
marker stays as it is (``plain``); a null id is hashed as empty text; repeated
rows get equal results; an empty table gives an empty result; other columns pass
through untouched.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from deliverlake.llm.frames import table

BLOCK = 1 << 16
#: Up to this many members an array of 16-bit numbers is no larger than a bitmap.
ARRAY_MEMBERS = 4096


@dataclass(frozen=True)
class Layout:
    """How documents are rearranged. No marker may begin with the end of a marker."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    seed: int = 7
    #: Percentage of documents that are rearranged, and of these, that start with the suffix.
    share: int = 100
    suffix_first: int = 50


class ArrayContainer:
    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class BitmapContainer:
    def __init__(self, members: np.ndarray):
        bits = np.zeros(BLOCK, np.uint8)
        bits[members] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, rank: int) -> int:
        reached = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = int(np.searchsorted(reached, rank, "right"))
        inside = np.flatnonzero(np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little"))
        return 64 * word + int(inside[rank - (reached[word - 1] if word else 0)])


class RunContainer:
    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.reached = starts.astype(np.uint16), np.cumsum(lengths)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.reached, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.reached[run - 1]) if run else 0)


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending ``members`` of one block."""
    breaks = np.flatnonzero(np.diff(members) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(members), BLOCK // 8):
        edges = np.concatenate([[0], breaks, [len(members)]])
        return RunContainer(members[edges[:-1]], np.diff(edges))
    return ArrayContainer(members) if len(members) <= ARRAY_MEMBERS else BitmapContainer(members)


class LineEnds:
    """The places right behind each line of a text, in characters."""

    def __init__(self, text: str):
        self.blocks, self.containers, counts = [], [], []
        for at in range(0, len(text), BLOCK):
            part = text[at : at + BLOCK]
            last = at + len(part) == len(text)
            if "\n" in part or last:
                ends = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4") == 10
                if last:
                    ends = ends.copy()
                    ends[-1] = True  # the last line may have no line feed
                members = np.flatnonzero(ends)
                self.blocks.append(at)
                self.containers.append(container(members))
                counts.append(len(members))
        self.reached = np.cumsum(counts, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.reached[-1]) if len(self.reached) else 0

    def behind(self, lines: int) -> int:
        """Where the first ``lines`` lines end."""
        if lines == 0:
            return 0
        block = int(np.searchsorted(self.reached, lines - 1, "right"))
        rank = lines - 1 - (int(self.reached[block - 1]) if block else 0)
        return self.blocks[block] + self.containers[block].select(rank) + 1


def rearrange(text: str, doc_id: str, layout: Layout = Layout()) -> dict:
    """One document's ``n_lines, form, prefix_chars, middle_chars, output``."""
    ends = LineEnds(text)
    out = {"n_lines": len(ends), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    digest = hashlib.sha256(f"{layout.seed}:{doc_id}".encode()).hexdigest()
    one, other, share, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or share % 100 >= layout.share or any(m in text for m in (layout.prefix, layout.suffix, layout.middle)):
        return out
    cuts = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    first, second = (ends.behind(k) for k in cuts)
    prefix, middle, suffix = layout.prefix + text[:first], layout.middle + text[first:second], layout.suffix + text[second:]
    spm = order % 100 < layout.suffix_first
    return out | {
        "form": "spm" if spm else "psm",
        "prefix_chars": first,
        "middle_chars": second - first,
        "output": suffix + prefix + middle if spm else prefix + suffix + middle,
    }


_REARRANGED = (
    StructType().add("n_lines", LongType()).add("form", StringType()).add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())
)


def fill_in_middle(text: Column, doc_id: Column, layout: Layout = Layout()) -> Column:
    """The struct ``n_lines, form, prefix_chars, middle_chars, output`` of each document."""

    @F.arrow_udf(_REARRANGED)
    def rearranged(texts: pa.Array, ids: pa.Array) -> pa.Array:
        numbers = {name: pa.int64() for name in ("n_lines", "prefix_chars", "middle_chars")}
        fields = [(name, numbers.get(name, pa.string())) for name in _REARRANGED.names]
        rows = [rearrange(t.as_py() or "", i.as_py(), layout) for t, i in zip(texts, ids)]
        return pa.array(rows, pa.struct(fields))

    return rearranged(text, F.coalesce(doc_id.cast("string"), F.lit("")))


def restore(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The document that was rearranged into ``output``."""
    part = lambda value, marker, i: F.split_part(value, F.lit(marker), F.lit(i))
    rest = part(output, layout.middle, 1)
    middle = part(output, layout.middle, 2)
    psm = F.concat(part(part(rest, layout.suffix, 1), layout.prefix, 2), middle, part(rest, layout.suffix, 2))
    spm = F.concat(part(rest, layout.prefix, 2), middle, part(part(rest, layout.prefix, 1), layout.suffix, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearrange_documents(docs: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """``docs`` with their text rearranged, their other columns unchanged."""
    text = fill_in_middle(docs["text"], docs["doc_id"], layout)["output"]
    return docs.select(*[text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns])


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Where every document was cut, with digests of its new text and of the text restored from it."""
    docs = table(spark, root, "documents")
    cut = docs.select("doc_id", fill_in_middle(docs["text"], docs["doc_id"]).alias("cut")).select("doc_id", "cut.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
