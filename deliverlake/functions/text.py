r"""Repair of text that an upstream encoder left as backslash-escaped bytes.

Some producers write non-ASCII text as the escapes of its UTF-8 bytes
(``caf\303\251`` or ``caf\xc3\xa9`` for ``café``) and sometimes wrap it in
quotes. The repair cuts a text into escapes and the runs between them, writes
each as the hexadecimal digits of its bytes, and reads all bytes as UTF-8. That
is built-in column functions throughout. Escapes by code point or character
name (``\u``, ``\U``, ``\N{...}``) are rare; only texts that hold one pass
through Python first, which rewrites them as octal escapes.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: One-letter escapes and the byte each stands for; an escaped line end stands for nothing.
LETTER_ESCAPES = {"n": "0A", "t": "09", "r": "0D", "a": "07", "b": "08", "f": "0C", "v": "0B", "\\": "5C", "'": "27", '"': "22", "\n": ""}

_TOKENS = r"(?s)\\[0-7]{1,3}|\\x[0-9A-Fa-f]{2}|\\[^x]|[^\\]+"
_CODE_POINT = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|N\{([^}]+)\}|(.))", re.DOTALL)


def code_points_to_octal(text: str) -> str | None:
    r"""``\u``, ``\U`` and ``\N`` escapes as octal ones; null when one is malformed or above one byte."""

    def octal(m: re.Match) -> str:
        digits, name, other = m[1] or m[2], m[3], m[4]
        if other and other not in "uUN":
            return m[0]
        if other:
            raise ValueError(m[0])
        code = int(digits, 16) if digits else ord(unicodedata.lookup(name))
        if code > 0xFF:
            raise ValueError(m[0])
        return f"\\{code:03o}"

    try:
        return _CODE_POINT.sub(octal, text)
    except (ValueError, KeyError, TypeError):
        return None


@F.arrow_udf(StringType())
def _octal_batch(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else code_points_to_octal(t) for t in texts.to_pylist()], pa.string())


def _token_bytes(token: Column) -> Column:
    """The hexadecimal bytes of one token; null for an octal escape above one byte."""
    letter = F.substring(token, 2, 1)
    octal = F.lpad(F.conv(F.substring(token, 2, 3), 8, 16), 2, "0")
    out = F.when(~token.startswith("\\"), F.hex(F.encode(token, "ISO-8859-1"))).when(
        letter.between("0", "7"), F.when(F.conv(F.substring(token, 2, 3), 8, 10).cast("int") < 256, octal)
    )
    out = out.when(letter == "x", F.substring(token, 3, 2))
    for char, code in LETTER_ESCAPES.items():
        out = out.when(letter == F.lit(char), F.lit(code))
    return out.otherwise(F.hex(F.encode(token, "ISO-8859-1")))


def _expand(text: Column) -> Column:
    """Escapes expanded and the bytes read as UTF-8; null when either fails."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0))
    complete = F.length(F.array_join(tokens, "")) == F.length(text)  # no token begins at a malformed escape
    codes = F.transform(tokens, _token_bytes)
    joined = F.when(F.forall(codes, lambda c: c.isNotNull()), F.unhex(F.array_join(codes, "")))
    return F.when(complete, F.try_validate_utf8(joined.cast("string")))


def repair_escaped_text(text: Column, strict: bool = False) -> Column:
    """The repaired text, without the double quotes around it.

    Null and empty text pass unchanged. What cannot be repaired (a character
    above U+00FF, a malformed escape, bytes that are not UTF-8) gives null, or
    raises when ``strict``.
    """
    by_code_point = text.rlike(r"\\[uUN]")
    one_escape_kind = F.when(by_code_point, _octal_batch(F.when(by_code_point, text))).otherwise(text)
    plain = ~text.rlike(r"[\\\x{80}-\x{10FFFF}]")
    expanded = F.when(plain, text).when(~text.rlike(r"[\x{100}-\x{10FFFF}]"), _expand(one_escape_kind))
    if strict:
        expanded = F.coalesce(expanded, F.raise_error(F.concat(F.lit("cannot repair text: "), F.substring(text, 1, 80))).cast("string"))
    return F.when(text.isNull() | (text == ""), text).otherwise(F.btrim(expanded, F.lit('"')))
