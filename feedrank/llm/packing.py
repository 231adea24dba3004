"""Pack tokenized documents into training sequences: concatenate and cut.

The first pass tokenizes every document and adds up the ids of each partition.
Running sums over these totals, one number per partition, give every document
its place in the one long row of all ids. The second pass cuts that row into
windows of fixed length. A window that begins in one partition and ends in
another is marked, as its pieces lie in the results of several tasks.

What holds in odd cases: a null or empty text is the end id alone; documents
without an id, and repeated ones, are packed like all others; an empty table
gives no pieces. Only the last sequence can be shorter than ``length``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm.tables import read_documents
from feedrank.llm.tokens import encode

LENGTH = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, str]:
    """A row for each piece of a document, and the type of an id in ``ids``.

    ``start``: the document's ids before the piece; ``length``: its ids;
    ``sequence_id`` and ``offset``: where it lies; ``boundary``: whether pieces
    of the sequence come from several partitions.
    """
    encoded, dtype = encode(docs, tokenizer, end_id, id_column, text_column)
    encoded = encoded.withColumn("part", F.spark_partition_id()).checkpoint()
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    # One row per partition: small enough for one task and for a broadcast.
    ends = totals.select("part", "total", F.sum("total").over(Window.orderBy("part")).alias("part_end"))
    placed = encoded.join(F.broadcast(ends.select("part", "part_end", (F.col("part_end") - F.col("total")).alias("part_start"))), "part")
    placed = placed.withColumn("at", F.col("part_start") + F.col("before"))
    windows = F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + doc_tokens - 1) div {length}"))
    cut = placed.withColumn("sequence_id", F.explode(windows)).withColumn("window", F.col("sequence_id") * length)
    cut = cut.withColumn("start", F.greatest(F.col("window") - F.col("at"), F.lit(0)))
    cut = cut.withColumn("length", F.least(F.col("window") + length - F.col("at"), "doc_tokens") - F.col("start"))
    size = np.dtype(dtype).itemsize
    return cut.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id",
        (F.col("at") + F.col("start") - F.col("window")).alias("offset"),
        ((F.col("window") < F.col("part_start")) | (F.col("window") + length > F.col("part_end"))).alias("boundary"),
        F.expr(f"substring(ids, cast(start * {size} + 1 as int), cast(length * {size} as int))").alias("ids"),
    ), dtype


def _checksums(dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            sums = [zlib.crc32(np.frombuffer(x.as_buffer(), dtype).astype("<u4")) for x in batch.column(at)]
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))

    return run


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces, dtype = pack(read_documents(spark, tables), tokenizer or default_tokenizer())
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes).replace("ids binary", "ids_crc32 long")
    return pieces.mapInArrow(_checksums(dtype), schema)
