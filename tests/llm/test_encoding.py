import hashlib
import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from deliverlake.llm import encoding, token_files

FOLDER = os.environ["TOKENIZER_DIR"]


def texts():
    rng = random.Random(6)
    alphabet = ["a", "b", "th", "ing", "the", " ", "  ", "\n", "\t", "'s", "'ll", "É", "ß", "漢字", "😀", "1", "23", "!", "...", "\x1c", "\x85", "　", "\xa0", "é", "Σ", "İ", "\r\n", "_", "-"]
    out = [None, "", " ", "<|endoftext|>", "a<|endoftext|> b<|startoftext|>", "aaaaaaaaaaaaaaaaaaaaaaaaa", "a" * 3000, " " * 50 + "x", "strawberry's WE'LL we'll", "\x00\x01"]
    out += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(1500)]
    out += ["".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(30))) for _ in range(1500)]
    return out


def test_byte_bpe_equals_the_tokenizers_library():
    path = os.path.join(FOLDER, encoding.VOCABULARY)
    own, library = encoding.ByteBpe(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in filter(None, texts()):
        want = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False) == text
    assert own.decode(np.array([own.merges and 188, 50256], "<u4")) == library.decode([188, 50256], skip_special_tokens=False)


def test_columns(spark):
    rows = [(i, t, 1) for i, t in enumerate(texts()[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    library = Tokenizer.from_file(os.path.join(FOLDER, encoding.VOCABULARY))
    for r in encoding.encode_documents(docs).collect():
        assert r.ids == library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids and r.n_tokens == len(r.ids)
    digests = docs.select("doc_id", encoding.round_trip(spark)("text").alias("t")).collect()
    assert all(r.t.decoded_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest() for r in digests)
    assert encoding.encode_documents(docs.limit(0)).count() == 0


def test_lower_case_pieces_have_the_same_ids():
    path = os.path.join(FOLDER, token_files.VOCABULARY)
    own, library = token_files.WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x20000) if chr(c).lower() != chr(c) or 0x300 <= c < 0x370]
    for text in [f"x{c}e\u0301{c} {c}" for c in letters]:
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_pieces_split_as_the_library_splits_them():
    path = os.path.join(FOLDER, token_files.VOCABULARY)
    own, library = token_files.WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    # Made-up texts: contractions, accents, digits, signs, control characters, special tokens, other scripts.
    texts = [
        "It's don't''re''s 'll'd x'tis a_b 1234 é&&& ª º ² ½ × ÷ ǅ ƻ ÿŸ ẞ",
        "ΣΑΣ <|endoftext|>OK <| A|> İstanbul's",
        "a\tb c\x85d\x1ce\u3000f",
        "".join(map(chr, range(1, 0x250))),
        "x".join(map(chr, range(0x21, 0x600))),
        "",
    ]
    for text in texts:
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text[:50])


@pytest.mark.parametrize("remembered", [96 << 20, 20_000])
def test_token_files(spark, tmp_path, monkeypatch, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", remembered)
    path = os.path.join(FOLDER, token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    rows = [(i * 3, t, "x") for i, t in enumerate(texts())]
    random.Random(7).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/new/folder", path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(manifest, f"{tmp_path}/new/folder").collect()}
    start = 0
    for i, t, _ in sorted(rows):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))), t
        start += len(ids)
    odd = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b"), (4, None)], "doc_id long, text string")
    manifest = token_files.write_token_files(odd, f"{tmp_path}/odd", path)
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in token_files.read_token_files(manifest, f"{tmp_path}/odd").collect()) == [(0, None, 2), (2, 4, 1), (3, 5, 2), (5, 5, 2)]
    empty = token_files.write_token_files(odd.limit(0), f"{tmp_path}/empty", path)
    assert token_files.read_token_files(empty, f"{tmp_path}/empty").count() == 0


def test_letters_newer_than_the_library():
    path = os.path.join(FOLDER, encoding.VOCABULARY)
    own, library = encoding.ByteBpe(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for letter in map(chr, [*range(0x500, 0x600), *range(0x860, 0x900), *range(0xC00, 0xD00), *range(0x2080, 0x20A0), *range(0xA7C0, 0xA800), 0x18FC8, 0x1DF90, 0x2B73A, 0x323B1]):
        text = f"a{letter}\u82d31!{letter}"
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_dotted_capital_i_before_other_marks():
    path = os.path.join(FOLDER, token_files.VOCABULARY)
    own, library = token_files.WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for mark in map(chr, [*range(0x300, 0x370), 0x94D, 0x5B0, 0x64B, 0x3099]):
        text = f"İ{mark}stanbul Aİ{mark} b"
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_folders_on_s3_are_named_as_arrow_knows_them():
    assert [token_files.arrow_uri(f) for f in ("s3a://b/x", "s3n://b/x", "s3://b/x", "hdfs://n/s3a://x", "/s3a/x")] == [
        "s3://b/x", "s3://b/x", "s3://b/x", "hdfs://n/s3a://x", "/s3a/x"
    ]
