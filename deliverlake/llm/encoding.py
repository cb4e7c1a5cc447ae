"""Byte-level BPE encoding and decoding of documents, in time linear in the text.

The usual way to encode merges pairs of a piece until none is left. Here a
piece is covered with tokens directly: an Aho-Corasick automaton finds every
token in it, the longest that fits is taken, and a token may only follow one it
is compatible with. Two tokens are compatible when merging would leave them
side by side; where a piece's neighbouring tokens all are, they are exactly the
tokens that merging gives. When no token can follow, the encoder steps back one
token and tries a shorter one, never entering the same position twice.

Decoding copies byte ranges out of one table of all tokens' bytes.

Defined results: null text has no tokens; special tokens written out in a text
get their own id, as in the tokenizers library; every row gives one row, repeated
rows equal ones, and an empty table none; very long texts are encoded piece by
piece, holding no more than their ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from deliverlake.llm.frames import table

VOCABULARY = "byte_bpe_50k.json"
#: Bytes of encoded pieces that a worker remembers before it starts anew.
REMEMBERED_BYTES = 48 << 20
#: Pairs of tokens whose compatibility a worker remembers.
REMEMBERED_PAIRS = 200_000

#: The pieces of byte-level BPE: contractions, then letters, digits or other signs with one space before, then white space.
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


#: Scripts settled long ago. Elsewhere newer editions of Unicode add letters that the tokenizers library may not know.
_UNSETTLED = regex.compile(r"[^\0-\u0557\u0590-\u087f\u0900-\u0bff\u1e00-\u208e\u20a0-\ua7cd\uac00-\uffff\U0001f000-\U0001faff\U00020000-\U0002a6df]")


def split_pieces(text: str) -> list[str]:
    """The pieces of ``text`` as the tokenizers library cuts them; by the library itself where letters may be disputed."""
    if not _UNSETTLED.search(text):
        return _PIECES.findall(text)
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """Encoded pieces of text by piece; unknown ones are encoded on first use.

    Before its entries take more than ``limit`` bytes it starts anew. A piece
    that alone takes a hundredth of that is encoded each time it is met.
    """

    #: Bytes of an entry beside its characters: two object headers and a slot.
    ENTRY = 190

    def __init__(self, encode: Callable[[str], bytes], limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.encode, self.limit, self.held = encode, limit, 0

    def __missing__(self, piece: str) -> bytes:
        found = self.encode(piece)
        size = self.ENTRY + 4 * len(piece) + len(found)
        if size * 100 > self.limit:
            return found
        if self.held + size > self.limit:
            self.clear()
            self.held = 0
        self.held += size
        self[piece] = found
        return found


class ByteBpe:
    """Encoder and decoder of one vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        letters, vocab = byte_letters(), loaded["model"]["vocab"]
        token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        #: By token id: the step at which merging forms it (-1 for single bytes) and its two halves.
        self.born = dict.fromkeys(token_bytes, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for step, pair in enumerate(loaded["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole, halves = vocab[left + right], (vocab[left], vocab[right])
            self.merges[halves] = step
            self.halves.setdefault(whole, halves)
            if self.born[whole] < 0:
                self.born[whole] = step
        self.compatible: dict[tuple[int, int], bool] = {}
        self.size = {i: len(b) for i, b in token_bytes.items()}
        self.finder = ahocorasick.Automaton()
        for i, b in token_bytes.items():
            if len(b) == 1 or i in self.halves:
                self.finder.add_word(b.decode("latin-1"), i)
        self.finder.make_automaton()

        token_bytes |= {i: t.encode() for t, i in self.special.items()}
        sizes = np.array([len(token_bytes.get(i, b"")) for i in range(max(token_bytes) + 1)])
        self.offsets = np.append(0, np.cumsum(sizes))
        self.table = np.frombuffer(b"".join(token_bytes.get(i, b"") for i in range(len(sizes))), np.uint8)
        self.pieces = Remembered(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes())
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Go back in time along the tokens that touched at the border. They would
        have merged if their own merge came before either was used up: at equal
        steps, the pair further left goes first.
        """
        left_end = right_end = len(self.merges)
        while True:
            step = self.merges.get((left, right))
            if step is not None and step < left_end and step <= right_end:
                return False
            left_born, right_born = self.born[left], self.born[right]
            if left_born < 0 and right_born < 0:
                return True
            if left_born > right_born:
                left, left_end = self.halves[left][1], left_born
            else:
                right, right_end = self.halves[right][0], right_born

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece, as merging would leave them."""
        n = len(piece)
        fits: list[list[int]] = [[] for _ in range(n)]
        size, compatible = self.size, self.compatible
        for last, token in self.finder.iter(piece.decode("latin-1")):
            fits[last + 1 - size[token]].append(token)  # the longest comes last
        if len(fits[0]) and size[fits[0][-1]] == n:
            return [fits[0][-1]]
        entered = bytearray(n + 1)
        out: list[int] = []
        at = 0
        while at < n:
            while fits[at]:
                token = fits[at].pop()
                after = at + size[token]
                if entered[after]:
                    continue
                if out:
                    pair = (out[-1], token)
                    fine = compatible.get(pair)
                    if fine is None:
                        if len(compatible) >= REMEMBERED_PAIRS:
                            compatible.clear()
                        fine = compatible[pair] = self._stay_apart(*pair)
                    if not fine:
                        continue
                out.append(token)
                at = after
                entered[at] = 1
                break
            else:
                at -= size[out.pop()]
        return out

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.specials is None or not self.specials.search(text):
            return b"".join(map(self.pieces.__getitem__, split_pieces(text)))
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if i % 2 else b"".join(map(self.pieces.__getitem__, split_pieces(part)))
            for i, part in enumerate(self.specials.split(text))
        )

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        starts, sizes = self.offsets[ids], self.offsets[ids.astype(np.int64) + 1] - self.offsets[ids]
        place = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.table[place].tobytes().decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def _loaded(spec: str) -> ByteBpe:
    """One encoder for each vocabulary and worker process."""
    name = hashlib.md5(spec.encode()).hexdigest()
    if name not in _LOADED:
        _LOADED[name] = ByteBpe(spec)
    return _LOADED[name]


def _vocabulary(spark: SparkSession, folder: str | None):
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_ROUND_TRIP = StructType().add("n_tokens", LongType()).add("ids_sha256", StringType()).add("decoded_sha256", StringType())


def token_ids(spark: SparkSession, folder: str | None = None):
    """A column function from text to its array of token ids."""
    spec = _vocabulary(spark, folder)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        bpe = _loaded(spec.value)
        # One text at a time: a list of them all would double what the batch takes.
        return pa.array([np.frombuffer(bpe.encode(t.as_py() or ""), "<i4") for t in texts], pa.list_(pa.int32()))

    return encoded


def round_trip(spark: SparkSession, folder: str | None = None):
    """A column function from text to its number of tokens and digests of the ids and of the decoded text."""
    spec = _vocabulary(spark, folder)

    @F.arrow_udf(_ROUND_TRIP)
    def checked(texts: pa.Array) -> pa.Array:
        bpe, rows = _loaded(spec.value), []
        for text in texts.to_pylist():
            ids = bpe.encode(text or "")
            decoded = bpe.decode(np.frombuffer(ids, "<u4")).encode()
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pa.array([dict(zip(_ROUND_TRIP.names, r)) for r in rows], pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return checked


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every row, ready for training."""
    ids = docs.select("doc_id", token_ids(docs.sparkSession, folder)(docs["text"]).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = table(spark, root, "documents")
    return docs.select("doc_id", round_trip(spark)(docs["text"]).alias("t")).select("doc_id", "t.*")
