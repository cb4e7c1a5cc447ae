"""Licence notices found in documents by diagonal voting.

Every three-word window of every document is joined to the windows of known
notices. A match votes for its diagonal, document position minus notice
position: a notice quoted without change puts all its votes on one diagonal.
Words added to or missing from a quote shift the rest of it to a diagonal close
by, so neighbouring diagonals are merged into one span.

Every span is then verified. The join compares the windows' words as well as
their hashes, so the places of a span's windows tell which words of the notice
stand where. The words that name the licence must stand unchanged and together,
because the notices of related licences differ in little else. Of the other
windows, those count that follow each other in the document as in the notice.
Their share of the notice is the span's, and the label is given from
``MIN_SHARE`` on.

Only built-in functions are used. The notices are a fixed list, so they are
broadcast; the windows of the documents are never shuffled. The matches are few
and are written, so texts are read once.

Defined results: null and empty texts have no words and no labels; repeated
rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverlake.llm.frames import let, materialize, table

WINDOW = 3
MIN_SHARE = 0.8
#: Diagonals at most this many words apart belong to one quote.
SLACK = 5

#: Short phrases that name a licence wherever they stand.
PHRASES = {
    "mit": "under the MIT license",
    "apache-2": "Apache license version 2",
    "cc-by-nc": "CC BY NC",
}

#: Opening or defining passages of common notices, and the words in them that tell
#: the licence from related ones, at least ``WINDOW`` of them: (label, text, name).
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction", "permission is hereby granted"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at", "apache license version 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "modification are permitted"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "person or organization obtaining"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software", "the authors be held liable"),
    ("mpl-2", "subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("epl", "made available under the terms of the Eclipse Public License", "eclipse public license"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work", "waived all copyright"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("all-rights-reserved", "All rights reserved", "all rights reserved"),
]

#: The GNU licences share their headers but for the name.
GNU_NAMES = {
    "GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Library General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
}
GNU_HEADERS = [
    "licensed under the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation",
]

#: Creative Commons licences are named by their terms, each with several spellings.
CC_TERMS = {
    "nc": ["NonCommercial", "Non Commercial"],
    "sa": ["ShareAlike", "Share Alike"],
    "nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs"],
}
CC_LICENSES = ["cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"]


def notices() -> list[tuple[str, str, str]]:
    """All known notices: (label, text, name)."""
    gnu = [(label, header.format(name), name.lower()) for name, label in GNU_NAMES.items() for header in GNU_HEADERS]
    commons = [
        (label, name, name.lower())
        for label in CC_LICENSES
        for spelling in product(*[CC_TERMS[term] for term in label.split("-")[2:]])
        for name in [" ".join(["Creative Commons Attribution", *spelling])]
    ]
    return NOTICES + gnu + commons


def license_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased.

    ``lower`` also maps two characters beyond ASCII to ASCII letters, the
    Kelvin sign and the dotted capital I; they are replaced first.
    """
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\u212A\u0130]", "é"))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(rows: DataFrame, text: Column, *keep: str) -> DataFrame:
    """``keep``, then ``at`` and ``window`` (its words) for every window of ``text``.

    One more row has an empty ``window`` and the number of words as ``at``, so
    that texts are read and split only once.
    """
    place = lambda at, window: F.struct(at.alias("at"), window.alias("window"))
    cut = lambda w: F.concat(
        F.array(place(F.size(w), F.lit(""))),
        F.transform(
            F.when(F.size(w) < WINDOW, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size(w) - WINDOW)),
            lambda i: place(i, F.concat_ws(" ", *[w[i + k] for k in range(WINDOW)])),
        ),
    )
    return rows.select(*keep, F.inline(let(license_words(text), cut)))


def notice_windows(spark: SparkSession) -> DataFrame:
    """``notice, label, phrase, n_windows, naming, notice_at, window, hash`` of the known notices.

    ``naming`` has the places of the windows that make up the licence's name.
    """
    known = [(label, text, text, True) for label, text in PHRASES.items()] + [(*notice, False) for notice in notices()]
    fields = ("label", "text", "name", "phrase")
    rows = F.array(*[F.struct(F.lit(i).alias("notice"), *[F.lit(v).alias(f) for f, v in zip(fields, x)]) for i, x in enumerate(known)])
    listed = spark.range(1).select(F.inline(rows))
    n_windows = lambda text: F.size(license_words(F.col(text))) - (WINDOW - 1)
    spaced = lambda text: F.concat(F.lit(" "), F.array_join(license_words(F.col(text)), " "), F.lit(" "))
    before = F.split(spaced("text"), spaced("name"))[0]
    first = F.size(F.array_remove(F.split(before, " "), ""))
    naming = F.sequence(first, first + n_windows("name") - 1)
    keep = ["notice", "label", "phrase", "n_windows", "naming"]
    found = _windows(listed.withColumns({"n_windows": n_windows("text"), "naming": naming}), F.col("text"), *keep)
    return found.where(F.col("window") != "").withColumnRenamed("at", "notice_at").withColumn("hash", F.xxhash64("window"))


def _in_order(places: Column, n_windows: Column) -> Column:
    """The most windows that follow each other in the document as in the notice.

    ``places`` has ``at, back`` for every match: its place in the document and,
    negated, in the notice, so that sorting puts only one match of a place in
    the document into a sequence. Kept per place in the notice: the longest
    sequence that ends there.
    """

    def extend(longest: Column, match: Column) -> Column:
        here = -match["back"]
        reached = F.coalesce(F.array_max(F.slice(longest, 1, here)), F.lit(0)) + 1
        return let(reached, lambda n: F.transform(longest, lambda old, i: F.when(i == here, F.greatest(old, n)).otherwise(old)))

    return F.aggregate(F.array_sort(places), F.array_repeat(F.lit(0), n_windows), extend, F.array_max)


def window_votes(docs: DataFrame) -> DataFrame:
    """The windows of ``docs`` (``doc_id, text_key, text``) that stand in a notice, and a row with the number of words of every text."""
    windows = _windows(docs, docs["text"], "doc_id", "text_key").withColumn("hash", F.xxhash64("window"))
    votes = windows.join(F.broadcast(notice_windows(docs.sparkSession)), ["hash", "window"], "left")
    return votes.where((F.col("window") == "") | F.col("notice").isNotNull()).drop("hash")


def license_spans(votes: DataFrame) -> DataFrame:
    """Per quote: ``doc_id, text_key, label, phrase, first_word, share``.

    Spans without the licence's name are left out. A phrase is all name, so it
    counts only when complete, one row for each place. Where the name of one
    notice begins that of another, the longer one counts.
    """
    key = ["doc_id", "text_key", "notice", "label", "phrase", "n_windows"]
    diagonals = votes.groupBy(*key, (F.col("at") - F.col("notice_at")).alias("diagonal")).agg(
        F.collect_set("notice_at").alias("matched"), F.min("at").alias("first_word"), F.first("naming").alias("naming")
    )
    name_length = F.when(F.size(F.array_except("naming", "matched")) == 0, F.size("naming"))
    same_place = Window.partitionBy("doc_id", "text_key", "name_at")
    along = Window.partitionBy("doc_id", "text_key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK), F.lit(False)).cast("int")
    return (
        diagonals.withColumns({"name_length": name_length, "name_at": F.col("diagonal") + F.col("naming")[0]})
        .withColumn("longest", F.max("name_length").over(same_place))
        .withColumn("named", F.col("name_length").isNotNull() & (F.col("phrase") | (F.col("name_length") == F.col("longest"))))
        .withColumn("apart", apart)
        .withColumn("quote", F.sum("apart").over(along))
        .withColumn("places", F.transform("matched", lambda i: F.struct((F.col("diagonal") + i).alias("at"), (-i).alias("back"))))
        .groupBy(*key, "quote")
        .agg(F.min("first_word").alias("first_word"), F.flatten(F.collect_list("places")).alias("places"), F.bool_or("named").alias("named"))
        .where("named")
        .select("doc_id", "text_key", "label", "phrase", "first_word", (_in_order(F.col("places"), F.col("n_windows")) / F.col("n_windows")).alias("share"))
    )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, the places of phrases, the labels, and the best share of a notice."""
    rows = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    votes = materialize(window_votes(rows), "license-votes")
    labels = lambda use: F.array_join(F.array_sort(F.collect_set(F.when(use, F.col("label")))), ",")
    place = F.when(F.col("phrase"), F.col("first_word").cast("long"))
    found = (
        license_spans(votes.where(F.col("window") != ""))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(
            F.count(place).alias("n_base"),
            F.min(place).alias("first_word"),
            F.max(place).alias("last_word"),
            labels(F.col("phrase")).alias("base_labels"),
            labels(F.col("share") >= MIN_SHARE).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    counted = votes.where(F.col("window") == "").select("doc_id", "text_key", F.col("at").cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(found["found_id"]) & (counted["text_key"] == found["found_key"])
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(table(spark, root, "documents"))
