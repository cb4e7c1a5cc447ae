"""Documents as flat files of token ids that training jobs memory-map.

A folder holds, for each part, ``<part>.bin``, the ids of its documents one
after the other as little-endian unsigned integers (16 bits wide when the
vocabulary allows, else 32), and ``<part>.idx``, little-endian signed 64-bit
integers: the number of documents n, their n ids (the least integer for null),
and n + 1 offsets into the part. Parts follow one another in ascending
``doc_id`` order; the base of each, the number of ids in the parts before it,
is a prefix sum over the manifest (one row for each part).

Every attempt of a task writes files of its own name and the manifest lists
those of the attempt that succeeded, so lost executors and repeated tasks leave
no trace in the result.

Defined results: null text is an end id alone; rows with a null ``doc_id`` come
first; repeated rows are all written; an empty table has no parts.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverlake.llm.encoding import Remembered, byte_letters
from deliverlake.llm.frames import materialize, table
from deliverlake.session import run_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: Bytes of encoded pieces, and of encoded words, that a worker remembers before it starts anew.
REMEMBERED_BYTES = 96 << 20
_NULL_ID = -(1 << 63)
_LATIN = re.compile(r"[!-~À-ɏ]*")
#: Starts of special tokens, which keep their case, and two letters that Python puts in lower case in its own way.
_AS_WRITTEN = re.compile(r"<\||[Σİ]")


class WordEncoder:
    """Encodes with the tokenizers library, each piece between spaces once.

    The vocabulary ignores case and drops white space, and no token or rule
    reaches across it, so a text's ids are those of its lower-case pieces, one
    after the other. The vocabulary file also says how a piece falls into words
    and signs; where that is beyond doubt (Latin script, no special token), only
    those not met before go to the library's model.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.split = regex.compile(json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.typecode = "H" if self.dtype.itemsize == 2 else "I"
        self.pieces = Remembered(self._encode_piece, REMEMBERED_BYTES)
        self.words = Remembered(self._encode_word, REMEMBERED_BYTES)

    def _encode_word(self, word: str) -> bytes:
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array(self.typecode, [token.id for token in self.model.tokenize(shown)]).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        if _LATIN.fullmatch(piece) and not _AS_WRITTEN.search(piece):
            return b"".join(map(self.words.__getitem__, self.split(piece)))
        return array(self.typecode, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        text = text.replace("\n", " ")
        if _AS_WRITTEN.search(text):
            pieces = [p if _AS_WRITTEN.search(p) else p.lower() for p in text.split(" ")]
        else:
            pieces = text.lower().split(" ")
        return b"".join(map(self.pieces.__getitem__, pieces))


_LOADED: dict[int, WordEncoder] = {}


def _loaded(spec: str) -> WordEncoder:
    """One encoder for each vocabulary and worker process."""
    name = zlib.crc32(spec.encode())
    if name not in _LOADED:
        _LOADED[name] = WordEncoder(spec)
    return _LOADED[name]


def arrow_uri(folder: str) -> str:
    """``folder`` as Arrow names it: Spark's schemes for S3 all mean ``s3``."""
    return re.sub(r"^s3[an]://", "s3://", folder)


def _files(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder that may be a URI, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    if folder.startswith("/"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), folder
    return pyarrow.fs.FileSystem.from_uri(arrow_uri(folder))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write ``doc_id, text`` below ``folder``; returns the manifest ``part, name, n_docs, n_ids, width, base``.

    Texts travel to their part before they are encoded: they are smaller than
    their ids, and finding the part borders then reads no more than texts.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(spec.value)
        files, top = _files(folder)
        name, part, ids, ends, out = uuid.uuid4().hex, None, [], [0], None
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for doc_id, text, number in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    files.create_dir(top, recursive=True)
                    part, out = number, files.open_output_stream(f"{top}/{name}.bin")
                data = encoder.encode(text or "") + end
                out.write(data)
                ids.append(_NULL_ID if doc_id is None else doc_id)
                ends.append(ends[-1] + len(data) // encoder.dtype.itemsize)
        if out is not None:
            out.close()
            with files.open_output_stream(f"{top}/{name}.idx") as index:
                index.write(np.array([len(ids), *ids, *ends], "<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_docs": len(ids), "n_ids": ends[-1], "width": encoder.dtype.itemsize}])

    parts = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = parts.withColumn("part", F.spark_partition_id()).mapInArrow(write, "part long, name string, n_docs long, n_ids long, width long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(written, "token-manifest").withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = _files(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            index = np.frombuffer(files.open_input_file(f"{top}/{row['name']}.idx").read_buffer(), "<i8")
            n = int(index[0])
            ids, ends = index[1 : n + 1], index[n + 1 :]
            with files.open_input_file(f"{top}/{row['name']}.bin") as data:
                for at in range(0, n, 4096):
                    stop, crc = min(at + 4096, n), []
                    for size in np.diff(ends[at : stop + 1]).tolist():
                        tokens = np.frombuffer(data.read_buffer(size * row["width"]), f"<u{row['width']}")
                        crc.append(zlib.crc32(tokens.astype("<u4").tobytes()))
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(ids[at:stop], mask=ids[at:stop] == _NULL_ID),
                            "start": ends[at:stop] + row["base"],
                            "n_tokens": np.diff(ends[at : stop + 1]),
                            "ids_crc32": pa.array(crc, pa.int64()),
                        }
                    )

    # One part a task: by the size of the manifest alone, Spark would give all parts to one.
    spread = manifest.select("name", "width", "base").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and report each document's place in them."""
    folder = run_folder(spark, "token-files")
    manifest = write_token_files(table(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(manifest, folder)
