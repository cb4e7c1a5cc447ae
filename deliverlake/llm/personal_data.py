"""Personal data in documents: by fixed formats, and by contexts learned from what these find.

E-mail addresses, IP addresses, card numbers and international phone numbers are
found by their formats. Identifiers in other formats (a local phone number, an
address without a domain ending) are found by what stands around them:

1. Every word group that holds a digit or an at sign fills a slot. The words
   beside the slot are its patterns, such as ``call me on _`` (the two words before
   it) and ``on _ after`` (one on each side). Groups in a known format are seeds.
2. Patterns and the different values seen in their slots form a graph. A pattern's
   score for a kind is the share of its values known to be of that kind; one
   doubtful value is added to each, so that a few seeds prove little. A value's
   score is that of its best pattern. Scores pass back and forth ``ROUNDS`` times,
   so a pattern may also be learned from values that other patterns found.
3. Values in the slots of patterns that reach ``MIN_SCORE`` are reported, if they
   look roughly like the kind.

Everything is built-in column functions. Texts are read once and never shuffled,
only the slots. Patterns are counted with partial sums, so one that fills a third
of all slots does not load one task.

Defined results: null text counts as empty and holds nothing; equal values in many
copies of a text count once as evidence; repeated rows get equal results; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.llm.frames import join_checked, let, materialize, table

#: Kinds by name, in the order of the results. Digits of a card number may be apart by one space or hyphen; its
#: pattern takes runs of 16 to 19 of them. Repetitions never give back what they took, so matching stays linear.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMATS)
#: What a text must hold for a kind to be looked for.
_SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"

#: A word with a digit or at sign, and groups of digits after it. Words also begin after an opening sign, colon or equals sign.
_SLOT = r"""(?<![^\s=:"'(<\[])[^\s=:"'(<\[0-9@]*+[0-9@]\S*+(?: [0-9(][0-9().-]*+(?![^\s,;:!?]))*+"""
#: Signs around a value that do not belong to it.
_AROUND = ".,;:!?\"'<>[]{}"
#: Characters beside a slot in which its neighbouring words are looked for.
_BESIDE = 60

ROUNDS = 3
MIN_SCORE = 0.8

_RUN = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check that card numbers pass: every second one from the right counts double."""
    value = lambda i: F.ascii(F.substr(digits, -i, F.lit(1))) - 48
    twice = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    add = lambda total, i: total + F.when(i % 2 == 0, twice(value(i))).otherwise(value(i))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is of that kind."""
    if kind == "ip":
        return value.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _resembles(kind: str, value: Column) -> Column:
    """Whether a value in no known format could be of the kind."""
    n_digits = F.length(_digits(value))
    return {
        "email": value.contains("@"),
        "ip": value.rlike(r"\A[0-9A-Fa-f]*+(?:[.:][0-9A-Fa-f]*+){2,}+(?:/[0-9]+)?\z"),
        "card": n_digits.between(12, 19) & ~value.rlike("[A-Za-z@]"),
        "phone": n_digits.between(6, 15) & ~value.rlike("[A-Za-z@]"),
    }[kind]


def running_sum(values: Column) -> Column:
    """The sums of the first 1, 2, ... ``values``, an array of integers.

    Arrays grow by copying; runs of ``_RUN`` values keep the copies short.
    """
    grow = lambda xs, start: F.aggregate(xs, F.array(start), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
    zero = F.lit(0)
    runs = F.transform(F.sequence(zero, F.floor((F.size(values) - 1) / _RUN).cast("int")), lambda i: F.slice(values, i * _RUN + 1, _RUN))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda xs: F.aggregate(xs, zero, lambda acc, x: acc + x))
        own = lambda bases: F.flatten(F.transform(parts, lambda xs, i: F.slice(grow(xs, bases[i]), 2, _RUN)))
        return let(grow(totals, zero), own)

    return F.when(F.size(values) == 0, values).otherwise(let(runs, joined))


def matches(text: Column, pattern: str) -> Column:
    """``start, end, value, before, after`` of every match: places in characters and the text up to the next match."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def placed(p: Column) -> Column:
        found, gaps = p["found"], p["gaps"]
        ends = running_sum(F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.length(value) + F.length(gap)))
        row = lambda value, i, end: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), gaps[i].alias("before"), gaps[i + 1].alias("after")
        )
        return let(ends, lambda e: F.transform(found, lambda value, i: row(value, i, e[i])))

    return let(parts, placed)


def known_spans(text: Column) -> Column:
    """``kind, start, end`` (kind as its place in ``KINDS``) of everything in a known format."""
    by_kind = []
    for number, kind in enumerate(KINDS):
        span = lambda m: F.struct(F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
        found = F.transform(F.filter(matches(text, FORMATS[kind]), lambda m: _valid(kind, m["value"])), span)
        by_kind.append(F.when(text.contains(_SIGNS[kind]), found).otherwise(F.array().cast(_SPANS)))
    return F.concat(*by_kind)


_SPANS = "array<struct<kind:int,start:int,end:int>>"
_SLOTS = "array<struct<start:int,end:int,value:bigint,kind:int,could_be:array<int>,patterns:array<string>>>"


def slots(text: Column) -> Column:
    """Every slot's place, the hash of its value, the known kind of that value or those it resembles, and its patterns."""
    word = r"[^\s]+"

    def beside(m: Column) -> Column:
        last = F.regexp_extract_all(F.lower(F.right(m["before"], F.lit(_BESIDE))), F.lit(word), F.lit(0))
        first = F.regexp_extract(F.lower(F.left(m["after"], F.lit(_BESIDE))), word, 0)
        return let(last, lambda w: F.array(
            F.when(F.size(w) > 1, F.concat_ws(" ", F.element_at(w, -2), F.element_at(w, -1), F.lit("_"))),
            F.when((F.size(w) > 0) & (first != ""), F.concat_ws(" ", F.element_at(w, -1), F.lit("_"), first)),
        ))

    def slot(m: Column) -> Column:
        value = F.btrim(m["value"], F.lit(_AROUND))
        lead = F.length(m["value"]) - F.length(F.ltrim(m["value"], F.lit(_AROUND)))
        start = m["start"] + lead
        kind = F.coalesce(*[F.when(F.exists(F.regexp_extract_all(value, F.lit(FORMATS[k]), F.lit(0)), lambda v: _valid(k, v)), F.lit(i)) for i, k in enumerate(KINDS)])
        could_be = F.array_compact(F.array(*[F.when(_resembles(k, value), F.lit(i)) for i, k in enumerate(KINDS)]))
        return F.struct(
            start.alias("start"), (start + F.length(value)).alias("end"), F.xxhash64(F.lower(value)).alias("value"), kind.alias("kind"),
            could_be.alias("could_be"), F.array_compact(beside(m)).alias("patterns"),
        )

    return F.transform(matches(text, _SLOT), slot)


def learn_patterns(seen: DataFrame) -> DataFrame:
    """``pattern, kind, score`` of the patterns that reach ``MIN_SCORE`` for a kind.

    ``seen`` has the slots of all documents, one row each.
    """
    links = materialize(
        seen.select("value", "kind", "could_be", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "value")
        .agg(F.first("kind").alias("kind"), F.first("could_be").alias("could_be")),
        "pattern-links",
    )
    names = [f"is_{k}" for k in KINDS]
    known = [(F.col("kind") == i).cast("double") for i in range(len(KINDS))]
    believed = None
    for turn in range(ROUNDS):
        if believed is None:
            scored = links.select("pattern", *[F.coalesce(x, F.lit(0.0)).alias(n) for x, n in zip(known, names)])
        else:
            scored = join_checked(links, believed, "value", ["pattern"]).select("pattern", *[F.coalesce(x, F.col(n), F.lit(0.0)).alias(n) for x, n in zip(known, names)])
        share = [(F.sum(n) / (F.count("*") + 1)).alias(n) for n in names]
        # A pattern that speaks for no kind more often than not has nothing to pass on.
        patterns = materialize(scored.groupBy("pattern").agg(*share).where(F.greatest(*names) >= 0.5), "patterns")
        if turn < ROUNDS - 1:
            unknown = join_checked(links.where("kind is null"), patterns, "pattern", ["value"], "inner")
            best = [F.max(F.when(F.array_contains("could_be", i), F.col(n)).otherwise(0.0)).alias(n) for i, n in enumerate(names)]
            believed = materialize(unknown.groupBy("value").agg(*best), "believed-values")
    kinds = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(n).alias("score")) for i, n in enumerate(names)])
    return patterns.select("pattern", F.inline(F.filter(kinds, lambda k: k["score"] >= MIN_SCORE)))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, known, learned`` for every row: two arrays of ``kind, start, end``, ordered by kind and start."""
    body = F.coalesce(docs[text], F.lit(""))
    has_any = body.rlike("[0-9@]")
    scanned = materialize(
        docs.select(
            docs[doc_id].alias("doc_id"),
            F.xxhash64(body).alias("text_key"),
            F.when(has_any, known_spans(body)).otherwise(F.array().cast(_SPANS)).alias("known"),
            F.when(has_any, slots(body)).otherwise(F.array().cast(_SLOTS)).alias("slots"),
        ),
        "personal-data",
    )
    seen = scanned.select("doc_id", "text_key", F.inline("slots"))
    learned = materialize(learn_patterns(seen).groupBy("pattern").agg(F.max_by("kind", "score").alias("learned_kind")), "learned-patterns")
    open_slots = seen.where("kind is null and size(could_be) > 0").select("doc_id", "text_key", "start", "end", "could_be", F.explode("patterns").alias("pattern"))
    found = (
        join_checked(open_slots, learned, "pattern", ["text_key", "start"], "inner")
        .where(F.array_contains("could_be", F.col("learned_kind")))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(F.array_sort(F.collect_set(F.struct(F.col("learned_kind").alias("kind"), "start", "end"))).alias("learned"))
    )
    same = scanned["doc_id"].eqNullSafe(found["found_id"]) & (scanned["text_key"] == found["found_key"])
    apart = lambda span: ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    return scanned.join(found, same, "left").select(
        "doc_id", "known", F.coalesce(F.filter("learned", apart), F.array().cast(_SPANS)).alias("learned")
    )


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much in known formats, and where it all stands."""
    found = find_personal_data(table(spark, root, "documents"))
    count = lambda i: F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(_written(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("known", "learned"))).alias("spans"),
    )
