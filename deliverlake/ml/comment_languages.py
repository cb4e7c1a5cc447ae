"""The languages of review comments, to route support.

A naive Bayes model learns which letters follow each other in texts of known
language, each group of letters counted once a text. Every language weighs the same, however many texts it has, because
reviewers need not write like the authors of those texts. Only words count:
digits, signs and emoji say nothing about a language.

The model has ``FEATURES`` numbers a language, however many texts it learns
from, and is fitted in one distributed pass. It only knows the languages it was
taught; comments without words, and those it can't tell apart, are ``unknown``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverlake.functions.text import repair_escaped_text
from deliverlake.operators.merge import row_hash
from deliverlake.sources.landed import read_table

UNKNOWN = "unknown"
FEATURES = 1 << 16
#: A language must be at least this probable to be named.
MIN_PROBABILITY = 0.6


def letter_groups(text: Column, once: bool = False) -> Column:
    """Groups of one to three letters that follow each other in the words of ``text``, word ends as spaces.

    Runs of over 40 letters are taken in pieces, which bounds the work a letter costs.
    ``once`` takes repeated words once, for those who only ask which groups occur.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}{1,40}"), F.lit(0))
    words = F.array_distinct(words) if once else words

    def of_size(word: Column, size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(word) - size + 1), lambda i: F.substring(word, i, F.lit(size)))

    def groups(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        return F.concat(of_size(word, 1), of_size(padded, 2), of_size(padded, 3))

    return F.flatten(F.transform(words, groups))


def fit_languages(texts: DataFrame, text: str = "text", lang: str = "lang") -> PipelineModel | None:
    """A model of the languages of ``texts``; None if no text has a language."""
    known = texts.select(letter_groups(texts[text], once=True).alias("groups"), texts[lang].alias("lang")).where(F.col("lang").isNotNull())
    sizes = known.groupBy("lang").count()
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(sizes)
    if not indexer.labels:
        return None
    # One row a language.
    weighted = known.join(F.broadcast(sizes), "lang").withColumn("weight", 1000 / F.col("count"))
    counts = HashingTF(inputCol="groups", outputCol="features", numFeatures=FEATURES, binary=True)
    bayes = NaiveBayes(weightCol="weight").fit(counts.transform(indexer.transform(weighted)))
    return PipelineModel([counts, bayes, IndexToString(inputCol="prediction", outputCol="best", labels=indexer.labels)])


def with_language(rows: DataFrame, model: PipelineModel | None, text: Column, *keep: Column) -> DataFrame:
    """``keep`` and the ``language`` of ``text`` for every row."""
    if model is None:
        return rows.select(*keep, F.lit(UNKNOWN).alias("language"))
    scored = model.transform(rows.select(F.struct(*keep).alias("keep"), letter_groups(text, once=True).alias("groups")))
    sure = (F.size("groups") > 0) & (F.array_max(vector_to_array("probability")) >= MIN_PROBABILITY)
    return scored.select("keep.*", F.when(sure, F.col("best")).otherwise(UNKNOWN).alias("language"))


def language_mix(reviews: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``language, comments, share`` of all comments that aren't blank, exact repeats of a review counted once.

    A comment that can't be repaired is judged as it is.
    """
    comment = F.col("comment")
    repaired = F.coalesce(repair_escaped_text(comment), comment)
    written = reviews.where(F.trim(comment) != "")
    judged = with_language(written, model, repaired, row_hash(reviews.schema).alias("review")).dropDuplicates(["review"])
    counted = judged.groupBy("language").agg(F.count(F.lit(1)).alias("comments"))
    return counted.withColumn("share", F.col("comments") / F.sum("comments").over(Window.partitionBy(F.lit(0)))).orderBy(F.desc("comments"), "language")


def review_comment_language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of review comments per language, learned from the texts of ``documents``."""
    return language_mix(read_table(spark, root, "review_events"), fit_languages(read_table(spark, root, "documents")))
