import re

from pyspark.sql import functions as F

from deliverlake.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(text):
    w = WORD.findall((text or "").translate(LOWER))
    hits = [(i, label) for label, p in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in hits]
    return len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_words_agree_on_every_character(spark):
    text = "".join(f"a{chr(c)}b " for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000) + "K İ"
    got = spark.createDataFrame([(text,)], "t string").select(F.size(licenses.license_words(F.col("t")))).first()[0]
    assert got == len(WORD.findall(text.translate(LOWER)))


def test_phrases_and_notices(spark):
    apache = licenses.NOTICES[1][1]
    changed = apache.replace("may not use", "may really not ever use").replace("file ", "")
    texts = [
        None, "", "mit license", "Released under the MIT License. Under  the--mit\nLICENSE", "CC BY-NC 4.0 cc by nc cc by nc by nc", "Licensed under the Apache License, Version 2.0.",
        "apache license version 2 under the mit license", "apache license version 20", "under the mıt license", "K cc by nc", apache, changed, "x " * 5000 + "cc by nc",
        "Copyright. All rights reserved.", "This work is licensed under the GNU General Public License, version 3.",
    ]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, "cc by nc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "cc by nc" if r.doc_id is None else texts[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in got}
    assert labels[10] == labels[11] == "apache-2" and labels[13] == "all-rights-reserved" and labels[14] == "gpl" and labels[2] == labels[0] == ""
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_related_licenses_are_told_apart(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, either version 3"
    apache = licenses.NOTICES[1][1]
    texts = {
        header.format("GNU General Public License"): "gpl",
        header.format("GNU Affero General Public License"): "agpl",
        header.format("GNU Lesser General Public License"): "lgpl",
        header.format("GNU General Private License"): "",
        header.format("GNU Affero General Public License") + " x" * 40 + " " + header.format("GNU General Public License"): "agpl,gpl",
        apache.replace("2.0", '2.0 (the "License")'): "apache-2",
        apache.replace("Version 2.0", "Version 1.1"): "",
        licenses.NOTICES[2][1].replace("are permitted", "are not permitted"): "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [got[i].labels for i in range(len(texts))] == list(texts.values())
    assert got[0].score == got[1].score == 1 and got[3].score == 0


def test_the_longest_name_counts(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "under the Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Creative Commons Attribution-Non-Commercial-No-Derivs 3.0": "cc-by-nc-nd",
        "available under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "Creative Commons Attribution 4.0, pictures Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by,cc-by-nc-sa",
        "Creative Commons": "",
        licenses.NOTICES[0][1] + " x" * 30 + " " + licenses.NOTICES[4][1]: "boost,mit",
        licenses.NOTICES[4][1]: "boost",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_every_notice_is_found_in_itself(spark):
    known = licenses.notices()
    docs = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(known)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [got[i].labels for i in range(len(known))] == [label for label, _, _ in known]
    assert all(r.score == 1 for r in got.values())


def test_windows_count_in_the_order_of_the_notice(spark):
    places = [[(0, 0), (1, -1), (2, -2)], [(0, -2), (1, -1), (2, 0)], [(5, 0), (5, -1), (6, -1), (9, -3), (8, -2)], [(i, 0) for i in range(9)]]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(places)], "i int, places array<struct<at: int, back: int>>")
    got = rows.orderBy("i").select(licenses._in_order(F.col("places"), F.lit(4))).collect()
    assert [r[0] for r in got] == [3, 1, 4, 1]
