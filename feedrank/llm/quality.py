"""Judge the quality of documents by two classifiers that teach each other.

One view is the content: words and runs of marks. The other is the metadata:
language, source, length and layout (line length, capitals, marks, how much
recurs). Both start from the labelled documents. In each round, all unlabelled
documents are scored. Of those that one view is sure of, the other learns: tasks add
up in how many good and bad ones each feature stands, and the weights of naive Bayes
follow from these numbers. A logistic regression on the labelled documents then
corrects these weights. Only the numbers, and the telling features of the bounded
labelled sample, reach the driver, however large the corpus is. Each view's score is
calibrated on labelled documents that it did not learn from; at the end both are
added up as log-odds.

What holds in odd cases: a null or empty text, and null metadata, are features
like any other; every row gets its own result, also where ids are null or
repeated; without labels all documents count as good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm import grading, words
from feedrank.llm.tables import read_documents, read_table, unused_name

#: Labelled documents used at most, drawn by hash.
SAMPLE = 8_000
ROUNDS = 3
#: A view teaches the other what it is so sure of.
SURE = 0.95
#: Features that a view goes by, and how many standard errors they must differ.
MOST_FEATURES = 2_000
ERRORS = 4
#: Documents whose chance of being good is below this are rejected.
KEPT_FROM = 0.3


def metadata(text: Column, lang: Column, source: Column) -> Column:
    """What is known of a document besides its words, as one string of terms."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    terms = F.split(text, " ")
    share = lambda characters: F.round(10 * (1 - F.length(F.translate(text, characters, "")) / size))
    values = {
        "lang": F.coalesce(lang.cast("string"), F.lit("none")),
        "source": F.coalesce(source.cast("string"), F.lit("none")),
        "length": F.floor(F.log2(size)),
        "line": F.floor(F.log2(size / (size - F.length(F.translate(text, "\n", "")) + 1))),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "marks": share("#*$%&|<>!?=_~^"),
        "space": share(" \t"),
        "variety": F.round(10 * F.size(F.array_distinct(terms)) / F.size(terms)),
    }
    return F.concat_ws(" ", *(F.concat(F.lit(name), F.regexp_replace(x.cast("string"), "[^0-9A-Za-z]", "0")) for name, x in values.items()))


@dataclass
class View:
    """What one view goes by: ``slope * sum of weights + shift`` are log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def chances(self, rows: grading.Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * rows.sums(self.weights) + self.shift, -40, 40)))


_FEATURES = 1 << grading.BITS
_VIEWS = ("content", "about")


def _find_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.steps(batch, "text"):
            found = [grading.text_features(part.column(x)) for x in ("text", "about")]
            lists = [words.binary_rows(x.index.astype(np.int32).view(np.uint8), x.first * 4) for x in found]
            yield pa.record_batch([part.column("label"), part.column("held"), *lists], ["label", "held", *_VIEWS])


def _count(views: list[View] | None):
    """For each view, how many documents of either label have each feature; the
    last place counts documents. True labels and taught ones are kept apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2, 2, _FEATURES + 1), np.int64)
        for batch in batches:
            rows = [grading.rows_in(batch.column(x)) for x in _VIEWS]
            label = batch.column("label").to_numpy()
            for v, own in enumerate(rows):
                chance = views[1 - v].chances(rows[1 - v]) if views else np.full(len(label), 0.5)
                taught = np.where(chance >= SURE, 1, np.where(chance <= 1 - SURE, 0, -1))
                for known, given in enumerate((np.where(label < 0, taught, -1), label)):
                    for k in (0, 1):
                        at = np.flatnonzero(given == k)
                        total[v, known, k, :-1] += np.bincount(own.take(at).index, minlength=_FEATURES)
                        total[v, known, k, -1] += len(at)
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array(place), pa.array(total.ravel()[place])], ["place", "count"])

    return run


def _keep_features(used: list[np.ndarray]):
    """Cut the features of documents down to those in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for name, use in zip(_VIEWS, used, strict=True):
                rows = grading.rows_in(batch.column(name))
                keep = use[rows.index]
                first = np.append(0, np.cumsum(keep))[rows.first]
                lists.append(words.binary_rows(rows.index[keep].view(np.uint8), first * 4))
            yield pa.record_batch([batch.column("label"), batch.column("held"), *lists], ["label", "held", *_VIEWS])

    return run


def feature_weights(taught: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Naive Bayes weights of the most telling features, from the numbers of bad and
    good documents. Labelled ones count for at least as much as all others."""
    taught, known = taught.astype(np.float64), known.astype(np.float64)
    documents = known[:, -1]
    total = taught + known * max(1.0, taught[:, -1].sum() / max(documents.sum(), 1))
    bad, good = (total[:, :-1] + 0.5) / (total[:, -1:] + 1)
    share = (bad + good) / 2
    z = np.abs(good - bad) / np.sqrt(share * (1 - share) * (1 / documents.clip(1)).sum())
    weights = np.log(good / bad) - np.log((1 - good) / (1 - bad))
    weights[np.argsort(-z, kind="stable")[MOST_FEATURES:]] = 0
    return np.where((z >= ERRORS) & (documents.min() > 0), weights, 0)


def _fit_view(weights: np.ndarray, rows: grading.Rows, label: np.ndarray, held: np.ndarray) -> View:
    fitted, tested = (np.flatnonzero(x) for x in (~held, held))
    own = rows.take(fitted)
    slope, shift = _calibrate(rows.take(tested).sums(weights), label[tested])
    weights = slope * weights + grading.fit(own, label[fitted], 2, start=slope * own.sums(weights) + shift).weights
    return View(weights, *_calibrate(rows.take(tested).sums(weights), label[tested]))


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into log-odds, by Newton's method. Two
    made-up rows at either end keep a perfect split finite."""
    if not len(scores) or not np.ptp(scores):
        return 0.0, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    center, width = scores.mean(), scores.std()
    x = np.append((scores - center) / width, [-2, 2, -2, 2])
    y = np.append(labels, [0, 0, 1, 1])
    a = np.zeros(2)
    design = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ a, -30, 30)))
        a += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), design.T @ (y - p) - 1e-3 * a)
    return float(a[0] / width), float(a[1] - a[0] * center / width)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE, rounds: int = ROUNDS) -> tuple[list[np.ndarray], float]:
    """Weights of each view and the shift that give log-odds of good quality, from
    at most ``most`` labels and all other documents."""
    drawn = grading.draw_labels(labels, "quality", most)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), metadata(F.col("text"), F.col("lang"), F.col("source")).alias("about"))
    rows = rows.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"), "left")
    held = F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    rows = rows.select("text", "about", F.least(F.coalesce("label", F.lit(-1)), F.lit(1)).alias("label"), held.alias("held"))
    rows = rows.mapInArrow(_find_features, "label int, held boolean, content binary, about binary").checkpoint()
    views = None
    for _ in range(rounds + 1):
        counts = rows.where("not held").mapInArrow(_count(views), "place long, count long").groupBy("place").agg(F.sum("count").alias("count")).toArrow()
        total = np.zeros((2, 2, 2, _FEATURES + 1), np.int64)
        total.ravel()[counts.column("place").to_numpy()] = counts.column("count").to_numpy()
        weights = [feature_weights(*own) for own in total]
        used = [(w != 0) | (feature_weights(0 * known, known) != 0) for w, (_, known) in zip(weights, total, strict=True)]
        sample = rows.where("label >= 0").mapInArrow(_keep_features(used), "label int, held boolean, content binary, about binary").toArrow()
        label, held = (sample.column(x).to_numpy() for x in ("label", "held"))
        views = [_fit_view(w, grading.rows_of(sample.column(x)), label, held) for x, w in zip(_VIEWS, weights, strict=True)]
    prior = np.log(((label == 1).sum() + 1) / ((label == 0).sum() + 1))  # each view's log-odds hold the prior once
    return [view.weights * view.slope for view in views], float(sum(view.shift for view in views) - prior)


def _score(model, text: int, about: int, schema: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (content, other), shift = model.value
        for batch in batches:
            for part in words.steps(batch, batch.schema.names[text]):
                odds = shift + sum(grading.text_features(part.column(i)).sums(w) for i, w in ((text, content), (about, other)))
                chance = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
                rest = [x for i, x in enumerate(part.columns) if i != about]
                yield pa.record_batch([*rest, pa.array(chance), pa.array(chance >= KEPT_FROM)], schema)

    return run


def judge_quality(docs: DataFrame, model: tuple[list[np.ndarray], float]) -> DataFrame:
    """Every document with the chance that it is good (``quality``) and whether
    it is ``kept``. Columns of these names are replaced."""
    docs = docs.drop("quality", "kept")
    about = unused_name(docs, "about")
    schema = T.StructType([*docs.schema.fields, T.StructField("quality", T.DoubleType()), T.StructField("kept", T.BooleanType())])
    sent = docs.sparkSession.sparkContext.broadcast(([x.astype(np.float32) for x in model[0]], model[1]))
    rows = docs.withColumn(about, metadata(F.col("text"), F.col("lang"), F.col("source")))
    return rows.mapInArrow(_score(sent, docs.columns.index("text"), len(docs.columns), schema.names), schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document."""
    docs = read_documents(spark, tables).select("doc_id", "text", "lang", "source")
    return judge_quality(docs, fit_quality(docs, read_table(spark, tables, "labels"))).select("doc_id", "quality", "kept")
