import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deliverlake.llm import quality
from deliverlake.llm.frames import join_checked, materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", "  \n\t ", "one", "a b", "a b c", "a b c a b c", "a b c a b c a", "x x x x x", "a b a b a b c",
    "line\nline\n line\nline \n\n\nline", "\n\n \n \n", "#*$%&|<> a# b", "é ü x \x1c ß 漢字", " a b c\td\x0be\x0cf\rg a b c ",
    " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 20}" for i in range(60)), "spam " * 9000,
    " ".join(str(i * i % 977) for i in range(20000)),
]


def measures(text):
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    rows = [(i, t, "host", "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")
    judged = quality.judge_documents(docs, docs.columns).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = {r[0]: r[1:] for r in judged.collect()}
    for i, t in enumerate(TEXTS):
        want = measures(t)
        assert got[i] == (*want, want[0] < 50 or 100 * want[4] > 50 * want[0]), (i, t and t[:40])


def good(i):
    return " ".join(f"{i}word{k}" for k in range(60))


def test_hosts_that_nearly_always_fail_are_rejected(spark):
    rows = [(i, "too short", "junk") for i in range(95)] + [(100 + i, good(i), "junk") for i in range(5)]
    rows += [(200 + i, good(i), f"fine{i % 9}") for i in range(300)]
    rows += [(600, "too short", "tiny"), (601, good(1), "tiny"), (602, good(2), None), (603, "short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {200 + i for i in range(300)} | {601, 602}


def test_a_small_host_is_not_condemned_by_a_few_failures(spark):
    rows = [(i, i % 10 == 0, f"h{i % 30}") for i in range(3000)] + [(9000, True, "one")]
    judged = spark.createDataFrame(rows, "id long, too_short boolean, host string")
    judged = judged.withColumns({r: F.lit(False) for r in quality.RULES[1:]})
    assert {r.host: r.host_rate for r in quality.host_rates(judged).collect()}["one"] < 0.7


def test_columns_pass_through_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, good(1), "h", True, 5)], "doc_id long, text string, source string, kept boolean, host long")
    assert quality.keep_good_documents(docs).collect() == docs.collect()
    assert quality.keep_good_documents(docs.limit(0)).columns == docs.columns
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1])
def test_hosts_without_spread(spark, n):
    docs = spark.createDataFrame([(i, good(i), "h") for i in range(n)], "doc_id long, text string, source string")
    assert quality.judge_documents(docs, ["doc_id"]).where("kept").count() == n


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_not_shuffled_by_host(spark):
    docs = spark.createDataFrame([(i, good(i), f"h{i % 3}") for i in range(9)], "doc_id long, text string, source string")
    assert "Exchange hashpartitioning" not in plan(quality.keep_good_documents(docs))


def test_many_hosts_meet_their_documents_on_salted_keys(spark):
    rows = [(f"h{i % 7}" if i % 11 else None, i % 5, i, i) for i in range(200)]
    judged = spark.createDataFrame(rows, "host string, n_words long, word_chars long, n_symbols long")
    rates = spark.createDataFrame([(f"h{i}", i / 10) for i in range(6)], "host string, host_rate double")
    joined = lambda limit: join_checked(judged, rates, "host", ["n_words", "word_chars"], limit=limit)
    salted = joined(3)
    assert "salt" in plan(salted) and "salt" not in salted.columns
    assert sorted(map(str, salted.collect())) == sorted(map(str, joined(9).collect()))


def test_salted_copies_are_never_broadcast(spark):
    """Files of facts compress well, so their size says little about the copies made of them."""
    facts = materialize(spark.range(300_000).select("id", (F.col("id") % 2).alias("fact")), "facts-of-a-test")
    rows = spark.range(1_000_000).select((F.col("id") % 400_000).alias("id"), F.col("id").alias("n"))
    for how in ("left", "inner"):
        joined = join_checked(rows, facts, "id", ["n"], how)
        assert "BroadcastHashJoin" not in plan(joined) and "SortMergeJoin" in plan(joined)
