"""Grade how toxic documents are, by ordinal regression on their words.

Labels only say whether a document is toxic. The grades come from them: among
labelled toxic documents, those with more of the words that set toxic documents
apart than the middle one are severe (2), the others mild (1); all others are 0.
One set of weights serves both thresholds.

What holds in odd cases: a null or empty text has no features and gets the
severity that the thresholds alone give; every row gets its own result, also
where ids are null or repeated; without labels no document counts as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm import grading, words
from feedrank.llm.tables import read_documents, read_table

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 10_000
GRADES = 3


def severity_grades(rows: grading.Rows, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 of labelled documents."""
    weights = np.zeros(1 << grading.BITS)
    used = grading.telling(rows, toxic, 50)
    more = np.bincount(rows.take(np.flatnonzero(toxic)).index, minlength=len(weights)) / max(1, toxic.sum())
    less = np.bincount(rows.take(np.flatnonzero(~toxic)).index, minlength=len(weights)) / max(1, (~toxic).sum())
    weights[used] = more[used] > less[used]
    count = rows.sums(weights)
    middle = np.median(count[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (count > middle), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text") -> grading.Grader:
    """Fit on at most ``sample`` labelled documents."""
    drawn = grading.labelled(docs.select(id_column, F.col(text_column).alias("text")), labels, "toxic", sample, id_column)
    rows = grading.with_features(drawn.select("text", "label"), "text").select("label", "features").toArrow()
    features, toxic = grading.rows_of(rows.column("features")), rows.column("label").to_numpy() > 0
    return grading.fit(features, severity_grades(features, toxic), GRADES)


def _score(model, column: int, schema: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = model.value
        grader = grading.Grader(weights, cuts)
        for batch in batches:
            for part in words.steps(batch, batch.schema.names[column]):
                above = grader.above(grading.text_features(part.column(column)).sums(weights))
                yield pa.record_batch([*part.columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= 0.5)], schema)

    return run


def grade_toxicity(docs: DataFrame, model: grading.Grader, text_column: str = "text") -> DataFrame:
    """Every document with its expected grade (``severity``, 0 to 2) and whether
    it is rather ``toxic`` than not. Columns of these names are replaced."""
    docs = docs.drop("severity", "toxic")
    schema = T.StructType([*docs.schema.fields, T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    sent = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.cuts))
    return docs.mapInArrow(_score(sent, docs.columns.index(text_column), schema.names), schema)


def toxicity_grades(spark: SparkSession, tables: str) -> DataFrame:
    """The expected toxicity of every document."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, tables, "labels"))
    return grade_toxicity(docs, model).drop("text")
