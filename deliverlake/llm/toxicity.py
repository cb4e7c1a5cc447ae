"""Toxic passages found by a linear-chain conditional random field.

The field has two states per word, toxic or not. A word's score is the sum of
learned weights of its hashed features (one of every word, the word itself, its
beginnings and ending, so that inflected and unseen forms share what was learned), and two learned
weights tie neighbouring words together. Forward and backward passes give each
word's marginal probability; a document's score is a calibrated function of its
strongest word and of the expected number of toxic words, and the offending
words are returned with their character offsets.

Labels mark documents, not words. Words to learn from are taken from them: in a
toxic document, those whose spelling, or beginning, is common in toxic documents
and rare in others.

The field is fitted on at most ``SAMPLE`` labelled documents of each class,
taken by a hash of their ids; the rest of the labelled documents are not needed
to find the weights. Every document is scored over its whole text.

Defined results: null and empty texts get the score of a text without any toxic
word; without labels of both classes every score is 0; repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from deliverlake.llm.frames import table

SAMPLE = 1500
FOLDS = 5
BUCKETS = 1 << 18
#: Words that are passed over in one row; the rows of a text hand their border values on, so its chain stays whole.
STRETCH = 64
PASSES = 25
#: Pull of every weight towards zero; it keeps words seen once or twice from marking a text.
PULL = 1.0
REMEMBERED = 400_000

_WORD = re.compile(r"[^\W\d_]+")
#: Log-odds of single words stay within this, so that products of a few of them stay finite.
_LIMIT = 50.0
_SPAN = StructType().add("start", IntegerType()).add("end", IntegerType()).add("probability", DoubleType())
_SCORED = StructType().add("score", DoubleType()).add("spans", ArrayType(_SPAN))


def words_of(text: str) -> list[str]:
    """The words of ``text`` in lower case, one for each match of ``_WORD`` in the text as it is.

    A dotted capital I becomes two characters in lower case, the second of which ends a word.
    """
    low = text.lower()
    return _WORD.findall(low) if len(low) == len(text) else [w.lower() for w in _WORD.findall(text)]


def word_features(word: str) -> list[int]:
    parts = ["any", "=" + word, *["^" + word[:k] for k in (3, 4, 5, 6)], "$" + word[-3:]]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def _stretches(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each word when texts of these sizes are cut into stretches."""
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = -(-sizes // STRETCH)
    return np.repeat(np.cumsum(rows) - rows, sizes) + within // STRETCH, within % STRETCH


def _borders(enter: np.ndarray, stay: np.ndarray, real: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the odds that reach it from the words before it and from those after it.

    ``rows`` has the number of rows of each text. A row as a whole acts on the
    two states as the product of its words' 2x2 matrices; these products, taken
    in order, carry the odds across.
    """
    before, after = np.zeros(int(rows.sum())), np.ones(int(rows.sum()))
    first, several = np.cumsum(rows) - rows, rows > 1
    first, rows = first[several], rows[several]
    if not len(rows):
        return before, after
    long = np.repeat(first - (np.cumsum(rows) - rows), rows) + np.arange(rows.sum())
    part = np.repeat(np.eye(2)[:, :, None], len(long), axis=2)  # state before, state after, row
    for t in range(STRETCH):
        moved = np.stack([part[:, 0] + part[:, 1], enter[t, long] * part[:, 0] + stay[t, long] * part[:, 1]], axis=1)
        part = np.where(real[t, long], moved, part)
        if t % 8 == 7:
            part /= part.max(axis=(0, 1))
    whole = np.zeros((2, 2, len(before)))
    whole[:, :, long] = part
    for k in range(1, int(rows.max())):
        row = first[rows > k] + k
        m, odds = whole[:, :, row - 1], before[row - 1]
        before[row] = np.clip((m[0, 1] + odds * m[1, 1]) / np.maximum(m[0, 0] + odds * m[1, 0], 1e-250), 1e-250, 1e250)
        row = (first + rows)[rows > k] - k
        m, odds = whole[:, :, row], after[row]
        after[row - 1] = np.clip((m[1, 0] + odds * m[1, 1]) / np.maximum(m[0, 0] + odds * m[0, 1], 1e-250), 1e-250, 1e250)
    return before, after


def marginals(scores: np.ndarray, sizes: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word being toxic, and the expected moves ``into`` and ``within`` toxic passages.

    ``ties`` weighs a toxic word after a plain one and after a toxic one. Both
    passes carry odds, which is all that two states need.
    """
    row, column = _stretches(sizes)
    opens = np.zeros(len(scores), bool)
    opens[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    own = np.exp(np.clip(scores, -_LIMIT, _LIMIT))
    enter, stay = (np.where(opens, own, own * np.exp(tie)) for tie in ties)
    rows = -(-sizes // STRETCH)
    real = np.zeros((STRETCH + 1, int(rows.sum())), bool)
    into, within = np.zeros(real.shape), np.zeros(real.shape)
    into[column, row], within[column, row], real[column, row] = enter, stay, True
    odds, last = _borders(into, within, real, rows)
    forward, backward = np.zeros((2, *real.shape))
    for t in range(STRETCH):
        odds = forward[t] = (into[t] + within[t] * odds) / (1 + odds)
    odds = last
    for t in range(STRETCH - 1, -1, -1):
        odds = backward[t] = np.where(real[t + 1], (1 + within[t + 1] * odds) / (1 + into[t + 1] * odds), last)
    forward, backward = forward[column, row], backward[column, row]
    follows = np.flatnonzero(~opens)
    came = forward[follows - 1]
    joint = np.stack([enter[follows] * backward[follows], came * stay[follows] * backward[follows]])
    return np.log(forward) + np.log(backward), (joint / (1 + came + joint.sum(axis=0))).sum(axis=1)


def toxic_words(texts: list[list[str]], toxic: list[bool]) -> list[set[str]]:
    """For each text, the words that mark it as toxic; none in texts that aren't.

    A word counts by the best of its spelling and beginnings. In each text only
    words with much the same support as its best one are taken, so that words
    which merely recur in copies of a toxic text are left out.
    """
    units = lambda word: {word, *(word[:k] for k in range(4, min(len(word), 8)))}
    seen = {True: Counter(), False: Counter()}
    for words, label in zip(texts, toxic):
        seen[label].update({u for w in set(words) for u in units(w)})
    n_toxic, n_plain = sum(toxic), len(toxic) - sum(toxic)
    support = {u: n for u, n in seen[True].items() if n >= 3 and n / n_toxic > 10 * (seen[False][u] + 2) / n_plain}
    out = []
    for words, label in zip(texts, toxic):
        best = {w: max(support.get(u, 0) for u in units(w)) for w in set(words)} if label else {}
        top = max(best.values(), default=0)
        out.append({w for w, n in best.items() if n and n > 0.2 * top})
    return out


class ToxicField:
    """The fitted field; small enough to send to every task."""

    def __init__(self, texts: list[str], toxic: list[bool]):
        self.weights, self.ties, self.scale = np.zeros(BUCKETS), np.zeros(2), np.array([-50.0, 0.0, 0.0])
        self.known: dict[str, float] = {}
        if any(toxic) and not all(toxic):
            self._fit([words_of(t) for t in texts], toxic)

    def _fit(self, texts: list[list[str]], toxic: list[bool]) -> None:
        index: dict[str, int] = {}
        words = np.array([index.setdefault(w, len(index)) for t in texts for w in t], np.int64)
        truth = np.array([w in marked for t, marked in zip(texts, toxic_words(texts, toxic)) for w in t], float)
        sizes = np.array([len(t) for t in texts])
        features = np.array([word_features(w) for w in index])
        opens = np.cumsum(sizes) - sizes
        follows = np.setdiff1d(np.arange(len(words)), opens)
        moves = np.array([(truth[follows] * (1 - truth[follows - 1])).sum(), (truth[follows] * truth[follows - 1]).sum()])
        memory, tie_memory = np.full(BUCKETS, 1e-6), np.full(2, 1e-6)
        for _ in range(PASSES):
            odds, expected = marginals(self.weights[features].sum(axis=1)[words], sizes, self.ties)
            per_word = np.bincount(words, truth - 1 / (1 + np.exp(-np.clip(odds, -50, 50))), len(index))
            slope = np.bincount(features.ravel(), np.repeat(per_word, features.shape[1]), BUCKETS) - PULL * self.weights
            memory += slope**2
            self.weights += 0.5 * slope / np.sqrt(memory)
            slope = moves - expected - PULL * self.ties
            tie_memory += slope**2
            self.ties += 0.2 * slope / np.sqrt(tie_memory)
        self._calibrate(self.evidence(texts)[0], np.array(toxic, float))

    def _calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression from a document's evidence to its label, by Newton's method."""
        x, self.scale = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(3)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.scale, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            self.scale += np.linalg.solve(bend, x.T @ (toxic - p) - 0.1 * self.scale)

    def evidence(self, texts: list[list[str]]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per text: its strongest word and the expected toxic words, both as logarithms; and each word's log-odds."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for t in texts for w in t if w not in self.known})
        if new:
            self.known.update(zip(new, self.weights[np.array([word_features(w) for w in new])].sum(axis=1).tolist()))
        sizes = np.array([len(t) for t in texts], np.int64)
        scores = np.fromiter((self.known[w] for t in texts for w in t), float, int(sizes.sum()))
        odds = np.split(np.clip(marginals(scores, sizes, self.ties)[0], -20, 20), np.cumsum(sizes)[:-1])
        out = [(max(o.max(initial=-20.0), -20.0), np.log((1 / (1 + np.exp(-o))).sum() + 1e-3)) for o in odds]
        return np.array(out).reshape(-1, 2), odds

    def score(self, texts: list[str]) -> list[dict]:
        evidence, odds = self.evidence([words_of(t) for t in texts])
        total = self.scale[0] + evidence @ self.scale[1:]
        out = []
        for text, value, own in zip(texts, (1 / (1 + np.exp(-np.clip(total, -50, 50)))).tolist(), odds):
            found = set(np.flatnonzero(own > 0).tolist())
            places = [m.span() for m in _WORD.finditer(text)] if found else []
            spans = [{"start": places[i][0], "end": places[i][1], "probability": float(1 / (1 + np.exp(-own[i])))} for i in sorted(found)]
            out.append({"score": value, "spans": spans})
        return out


def held_out(doc_id: Column) -> Column:
    """One document in ``FOLDS``, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_field(docs: DataFrame, labels: DataFrame) -> ToxicField:
    """Fit on at most ``SAMPLE`` documents of each class outside the held-out fold.

    Of several rows with one id, one is taken.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == c).select("doc_id", "toxic").distinct().orderBy(order, "doc_id").limit(SAMPLE) for c in (0, 1)]
    sample = chosen[0].unionByName(chosen[1])
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = found.groupBy("doc_id", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text")).orderBy("doc_id", "text", "toxic").collect()
    return ToxicField([r.text or "" for r in rows], [r.toxic == 1 for r in rows])


def score_documents(docs: DataFrame, field: ToxicField) -> DataFrame:
    """``doc_id, score, spans`` for every row; spans are the toxic words' character offsets."""
    model = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf(_SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 256):
            out += model.value.score([t or "" for t in texts[at : at + 256].to_pylist()])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(span))]))

    return docs.select("doc_id", scored("text").alias("s")).select("doc_id", "s.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document and where its toxic words stand."""
    docs = table(spark, root, "documents")
    scored = score_documents(docs, fit_field(docs, table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
