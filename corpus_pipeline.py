"""Turn raw documents into training sequences, stage by stage.

Every stage works on all documents that the one before it kept. Its result is
written as Parquet under the session's shared checkpoint folder and read again,
so a lost executor costs at most the stage at hand.

    sequences = corpus_pipeline.run(spark, "s3://bucket/corpus")

The folder holds ``documents``, ``labels`` and ``benchmark``. All stages but the
last return the columns of ``documents``. Documents without an id pass the stages
that compare documents unchanged; an empty table passes all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.leaks import find_leaks
from feedrank.llm.near_copies import group_near_copies
from feedrank.llm.packing import default_tokenizer, pack
from feedrank.llm.quality import fit_quality, judge_quality
from feedrank.llm.repeats import remove_repeats
from feedrank.llm.tables import read_documents, read_table, set_aside, without_documents
from feedrank.sources.versioned import run_folder

#: Benchmark items of fewer words are names or everyday phrases; a document that
#: holds one is no copy of the benchmark.
LEAST_LEAKED_WORDS = 3


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifiers reject."""
    docs, back = set_aside(docs, "quality", "kept")
    judged = judge_quality(docs, fit_quality(docs, read_table(spark, tables, "labels")))
    return judged.where("kept").drop("quality", "kept").withColumnsRenamed(back)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return without_documents(docs, group_near_copies(docs).where("id != component").select("id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove passages that stand in an earlier document."""
    docs, back = set_aside(docs, "n_words", "n_removed")
    cut = remove_repeats(docs).drop("n_words", "n_removed").withColumnsRenamed(back)
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    leaks = find_leaks(docs, read_table(spark, tables, "benchmark"))
    return without_documents(docs, leaks.where(F.col("length") >= LEAST_LEAKED_WORDS).select("doc_id"))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the token ids of all documents into sequences; a row per piece."""
    return pack(docs, default_tokenizer())[0]


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    folder = f"{run_folder(spark, 'corpus')}/{uuid.uuid4().hex}"
    docs = read_documents(spark, tables)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
