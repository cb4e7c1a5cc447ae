"""Quality rules judged per document and per host.

A document fails on its own when it is too short or repeats itself. Hosts are
then judged by how often their documents break each rule: failures are summed
per host, every rate is shrunk towards the rate of all hosts with a beta prior
fitted to the spread between hosts (so a host with three documents is not
condemned by them), and a host whose shrunk rate passes the limit takes all
its documents with it.

Everything is built-in column functions. Texts are read once and not
shuffled: the rates go to the documents. They are broadcast up to a checked
number of hosts; beyond it documents and rates meet on salted keys, so that a
large host is spread over many tasks.

Defined results: null text has no words and fails as too short; a document
without a host is judged on its own; repeated rows are judged alike and each
counts for its host; an empty table gives an empty result; other columns pass
through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.llm.frames import join_checked, let, materialize, table, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A host is rejected when its shrunk failure rate on any rule is above this.
MAX_HOST_RATE = 0.8

RULES = ("too_short", "repetitive", "symbol_heavy", "repeated_lines")


def rule_failures() -> dict[str, Column]:
    """Which rules a document breaks, from the columns of ``text_measures``."""
    n_words = F.col("n_words")
    failed = (
        n_words < MIN_WORDS,
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words,
        10 * F.col("n_symbols") > n_words,
        10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    )
    return dict(zip(RULES, failed))


def _repeated_positions(keys: Column, bits: Column) -> Column:
    """Low ``bits`` bits of those sorted ``keys`` whose high bits occur more than once."""
    high = lambda x: F.call_function("shiftright", x, bits)
    last = F.size(keys) - 1
    twice = lambda x, i: ((i < last) & (high(x) == high(keys[F.least(i + 1, last)]))) | (
        (i > 0) & (high(x) == high(keys[F.greatest(i - 1, F.lit(0))]))
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    return F.transform(F.filter(keys, twice), lambda x: x.bitwiseAND(mask).cast("int"))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows that begin at the ascending ``starts``."""
    zero = F.struct(F.lit(-3).alias("at"), F.lit(0).cast("long").alias("n"))
    step = lambda acc, p: F.struct(p.alias("at"), (acc["n"] + F.least(F.lit(3), p - acc["at"])).alias("n"))
    return F.aggregate(starts, zero, step, lambda acc: acc["n"])


def repeat_words(w: Column) -> Column:
    """Words inside three-word windows that the word array ``w`` holds at least twice.

    Window hashes carry their position in the low bits, so one sort of plain
    longs brings equal windows together. Windows with equal truncated hashes
    are then compared as text, which removes chance collisions.
    """
    bits = F.length(F.bin(F.size(w)))
    packed = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.coalesce(
            F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(i.cast("long")),
            F.lit(0).cast("long"),
        ),
    )

    def exact(candidates: Column) -> Column:
        window = lambda p: F.struct(F.concat_ws(" ", w[p], w[p + 1], w[p + 2]).alias("text"), p.alias("at"))

        def twice(found: Column) -> Column:
            last = F.size(found) - 1
            same = lambda x, i: ((i < last) & (x["text"] == found[F.least(i + 1, last)]["text"])) | (
                (i > 0) & (x["text"] == found[F.greatest(i - 1, F.lit(0))]["text"])
            )
            return _covered(F.sort_array(F.transform(F.filter(found, same), lambda x: x["at"])))

        return let(F.sort_array(F.transform(candidates, window)), twice)

    found = let(F.sort_array(packed), lambda keys: _repeated_positions(keys, bits))
    return F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(
        let(found, lambda c: F.when(F.size(c) == 0, F.lit(0).cast("long")).otherwise(exact(c)))
    )


def text_measures(text: Column) -> Column:
    """A struct of the counts the rules look at; all zero for null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    by_word = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeat_words(w).alias("n_repeat_words"),
        ),
    )
    by_line = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return let(
        F.struct(by_word.alias("w"), by_line.alias("l")),
        lambda m: F.struct(
            m["w"]["n_words"].alias("n_words"),
            m["w"]["word_chars"].alias("word_chars"),
            symbols.alias("n_symbols"),
            m["l"]["n_lines"].alias("n_lines"),
            m["l"]["n_dup_lines"].alias("n_dup_lines"),
            m["w"]["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host, its largest shrunk failure rate over all rules: ``host, host_rate``.

    ``judged`` has ``host`` and one boolean column per rule. The prior of each
    rule comes from the moments of the hosts' rates: the less hosts differ
    beyond chance, the more documents it takes to move a host from the mean.
    """
    counts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES]
    )
    rates = counts.select(
        "host",
        F.col("n").cast("double").alias("n"),
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("double").alias("failed")) for r in RULES])).alias("x"),
    ).select("host", "n", "x.rule", "x.failed")
    mean = F.col("failed_all") / F.col("n_all")
    chance = mean * (1 - mean)
    between = F.col("squares") / F.col("n_all") - mean * mean - chance * F.col("hosts") / F.col("n_all")
    strength = F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1e6), chance / between - 1))).otherwise(1e6)
    prior = (
        rates.groupBy("rule")
        .agg(
            F.sum("n").alias("n_all"),
            F.sum("failed").alias("failed_all"),
            F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"),
            F.count("*").alias("hosts"),
        )
        .select("rule", mean.alias("mean"), strength.alias("strength"))
    )
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return rates.join(prior, "rule").groupBy("host").agg(F.max(shrunk).alias("host_rate"))


def judge_documents(docs: DataFrame, carry: list[str], text: str = "text", host: str = "source") -> DataFrame:
    """The measures and the verdict of every document.

    Returns the input columns named in ``carry`` as the struct column ``doc``
    (so no name can clash), the columns of ``text_measures``, ``base_failed``
    (too short or repetitive), ``host_rate`` (null without a host) and ``kept``.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in carry]).alias("doc"),
        docs[host].alias("host"),
        text_measures(docs[text]).alias("measures"),
    )
    judged = materialize(rows.select("doc", "host", "measures.*").withColumns(rule_failures()), "quality")
    rejected = F.coalesce(F.col("host_rate") > MAX_HOST_RATE, F.lit(False))
    return (
        join_checked(judged, materialize(host_rates(judged), "host-rates"), "host", ["n_words", "word_chars", "n_symbols"])
        .withColumn("base_failed", F.col("too_short") | F.col("repetitive"))
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("host", *RULES)
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge_documents(docs, docs.columns).where("kept").select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    judged = judge_documents(table(spark, root, "documents"), ["doc_id"])
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
