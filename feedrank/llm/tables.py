"""Tables of the corpus, and small helpers for tables of any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``documents``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables, "documents")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has such a column."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Ids up to this many are sent to all executors; more are joined.
BROADCAST_IDS = 1_000_000


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its own columns of these names renamed, and the way back."""
    taken = {x.lower() for x in names}
    back = {unused_name(df, f"own_{x}"): x for x in df.columns if x.lower() in taken}
    return df.withColumnsRenamed({own: new for new, own in back.items()}), back


def without_documents(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents whose id is not in the only column of ``ids``. Documents
    without an id stay."""
    gone = ids.toDF(unused_name(docs, "gone")).distinct().checkpoint()
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone
    return docs.join(gone, docs[id_column] == gone[gone.columns[0]], "left_anti")
