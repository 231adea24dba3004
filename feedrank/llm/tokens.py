"""Token ids of whole texts, with a tokenizer read from a file."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose ids a task remembers; it starts anew beyond that.
REMEMBERED_WORDS = 600_000

# Plain letters, whose lower case and byte form are the same in any library.
_LETTERS = re.compile("([a-zà-öø-ÿ]+)([.,!?;:*$%&#|]*)")


class _WordIds(dict):
    """Ids of words between white space, as bytes; made when first asked for.

    Only for tokenizers that drop white space: there a text's ids are those of
    its words. Most words are plain letters with marks behind them; they skip
    the general steps before the merges, which take most of the time.
    """

    def __init__(self, tokenizer, dtype):
        from tokenizers import pre_tokenizers

        self.tokenizer, self.dtype, self.parts = tokenizer, dtype, {}
        self.merge = tokenizer.model.tokenize
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) + len(self.parts) > REMEMBERED_WORDS:
            self.clear()
            self.parts.clear()
        text = word.decode()
        plain = _LETTERS.fullmatch(text.lower())
        if plain:
            letters, marks = plain.groups()
            if letters not in self.parts:
                form = letters if letters.isascii() else self.as_bytes(letters)[0][0]
                self.parts[letters] = np.array([x.id for x in self.merge(form)], self.dtype).tobytes()
            if marks and marks not in self.parts:
                self.parts[marks] = self._encode(marks)
            out = self.parts[letters] + (self.parts[marks] if marks else b"")
        else:
            out = self._encode(text)
        self[word] = out
        return out


def _drops_white_space(tokenizer) -> bool:
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids("One two, 3.") == ids("One") + ids("two,") + ids("3.") == ids(" One\t two,\n3. ") and ids("Straße!") == ids("straße") + ids("!")


def _encode(definition, end_id: int | None, dtype: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.value)
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()
    known = _WordIds(tokenizer, dtype) if _drops_white_space(tokenizer) else None
    before = 0
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part, out = batch.slice(i, 500), []
            for text in part.column("text").to_pylist():
                if known is None:
                    own = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype).tobytes()
                else:
                    own = b"".join(map(known.__getitem__, (text or "").encode().split()))
                out.append(own + end)
            count = np.array([len(x) for x in out], np.int64) // np.dtype(dtype).itemsize
            start = before + np.cumsum(count) - count
            before += int(count.sum())
            yield pa.record_batch([part.column("doc_id"), pa.array(out, pa.binary()), pa.array(count), pa.array(start)], ["doc_id", "ids", "doc_tokens", "before"])


def encode(docs: DataFrame, tokenizer: str, end_id: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, str]:
    """``(doc_id, ids, doc_tokens, before)`` for each document, and the type of
    an id in ``ids`` (little-endian, two bytes where the vocabulary allows).

    ``before`` counts the ids of earlier documents of the same partition. The
    driver reads the tokenizer's file and sends it to the executors.
    """
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    top = max([end_id or 0, *Tokenizer.from_str(definition).get_vocab().values()])
    dtype = "<u2" if top < 1 << 16 else "<u4"
    spark: SparkSession = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    run = partial(_encode, spark.sparkContext.broadcast(definition), end_id, dtype)
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, doc_tokens long, before long"), dtype
