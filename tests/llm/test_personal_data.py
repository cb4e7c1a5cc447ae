import random
import re

import pytest
from pyspark.sql import functions as F

from deliverlake.llm import personal_data as p

# Every address, number and name below is made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def by_definition(text):
    out = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if fine:
                out.append((number, *m.span()))
    return out


def texts():
    rng = random.Random(11)
    out = [
        None, "", "a@b.c_d@e.f", "a@b.c.@d.e@f.g", "@a.b x@y", "😀 é bob@mail.example, 10.0.0.256 10.0.0.255 010.00.0.0001 1.2.3.4.5.6.7.8",
        "4111 1111 1111 1111 and 4111-1111-1111-1112", "4111111111111111 4", "+1 (415) 555-0100. +1 -- +12345 +123 456 789 012 345 678",
        "5500 0000 0000 0004-", "0" * 4000 + ".0.0.0", "x" * 50_000, "a.b" * 20_000, "7 " * 20_000, "b@c.de " * 3000,
    ]
    parts = ["a", "@", ".", "+", "-", " ", "  ", "(", ")", "_", "é", "1", "12", "255", "4111111111111111", "b.c", "10.1.2.3", "x@y.z", "+49 30 1234567"]
    out += ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(600)]
    out += ["".join(rng.choice("0123456789 -") for _ in range(60)) for _ in range(300)]
    return out


def test_known_formats_equal_plain_matching(spark):
    rows = [(i, t) for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "id long, text string").repartition(8)
    got = {r.id: [tuple(s) for s in r.s] for r in df.select("id", p.known_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    for i, t in rows:
        assert got[i] == by_definition(t), ascii((t or "")[:100])


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_running_sum(spark, n):
    values = [i % 7 for i in range(n)]
    df = spark.createDataFrame([(values,)], "v array<int>")
    (row,) = df.select(p.running_sum(F.col("v")).alias("s")).collect()
    assert row.s == [sum(values[: i + 1]) for i in range(n)]


def spoken(spans, text):
    return {(p.KINDS[s.kind], text[s.start : s.end]) for s in spans}


def test_contexts_find_other_formats(spark):
    rows = [(i, f"Hello {i}th reader, please call me on +49 30 55501{i:02d} after lunch.") for i in range(12)]
    rows += [(100 + i, f"Write to person{i}@mail.example today or send mail to person{i}@post.example soon.") for i in range(12)]
    rows += [(200 + i, f"It costs about {1000 * i + 7} coins, or about +49 30 77701{i:02d} of them.") for i in range(12)]
    rows += [
        (300, "You can call me on 030 5550199 after work."),
        (301, "Please write to jörg@büro, thanks."),
        (302, "It costs about 030 5550188 coins."),
        (303, "You can call me on 7 after work."),
        (304, None), (305, ""), (None, "Now call me on 0171-5550123, after all."),
        (300, "You can call me on 030 5550199 after work."),
    ]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, known string, kind int")
    got = p.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    learned = {r.doc_id: spoken(r.learned, text[r.doc_id]) for r in got if r.learned}
    assert learned == {300: {("phone", "030 5550199")}, 301: {("email", "jörg@büro")}, None: {("phone", "0171-5550123")}}
    assert all([tuple(s) for s in r.known] == by_definition(text[r.doc_id]) for r in got)
    assert p.find_personal_data(docs.limit(0)).count() == 0


def test_patterns_are_learned_from_what_others_found(spark):
    """Values found by one pattern teach the next, which has no known format in its slot."""
    rows = [(i, f"dial this number +49 30 55501{i:02d} now") for i in range(20)]
    rows += [(100 + i, f"dial this number 030 66601{i:02d} now") for i in range(3)]
    rows += [(200 + i, f"ring up grandma under 030 66601{i % 3:02d} tonight") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    seen = docs.select(F.inline(p.slots(F.col("text"))))
    found = {r.pattern: r.score for r in p.learn_patterns(seen).collect() if r.kind == 3}
    assert found["this number _"] > 0.8 and "grandma under _" not in found
    more = docs.unionByName(spark.createDataFrame([(300 + i, f"{w} 030 66601{i:02d} x") for i in range(3, 30) for w in ("dial this number", "so ring grandma under")], "doc_id long, text string"))
    more = more.unionByName(spark.createDataFrame([(900 + i, f"dial this number +49 30 44401{i:03d} now") for i in range(400)], "doc_id long, text string"))
    found = {r.pattern for r in p.learn_patterns(more.select(F.inline(p.slots(F.col("text"))))).collect() if r.kind == 3}
    assert "grandma under _" in found


def test_no_python_and_no_shuffled_texts(spark):
    docs = spark.createDataFrame([(1, "a@b.c")], "doc_id long, text string")
    plan = p.find_personal_data(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
