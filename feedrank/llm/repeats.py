"""Remove passages that stand elsewhere in the corpus already.

A window is ``width`` consecutive words of one document. The smallest hash of
``anchor_words`` consecutive words inside it is its minimiser. Neighbouring
windows mostly share one, so they travel as one packed string to the partition
of that minimiser, where a sort brings equal windows together. The string holds a
64-bit hash of each window, so that different ones stay apart even where very many
share a minimiser.

What holds in odd cases: a null or empty text has no words and stays as it is;
a document without an id is neither changed nor compared; rows that share an id
count as one place, so none of them is the earlier copy of another; an empty
table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm import words
from feedrank.llm.tables import read_documents, unused_name

WIDTH = 20
ANCHOR_WORDS = 5
_RUNS = "anchor long, id long, start long, windows long, packed binary"
_SPANS = "id long, start long, windows long"


def _first_smallest(values: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive values, the place of the first smallest."""
    at, have = np.arange(len(values)), 1
    while have < span:
        step = min(have, span - have)
        left, right = at[:-step], at[step:]
        at, have = np.where(values[right] < values[left], right, left), have + step
    return at


def _later(codes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks windows that equal one before them; the input is in the order of
    (id, start). Windows of one and the same place are no copies."""
    known, first = np.unique(codes, return_index=True)
    later = np.ones(len(codes), bool)
    later[first] = False
    at = np.flatnonzero(later)
    origin = first[np.searchsorted(known, codes[at])]
    later[at[(ids[at] == ids[origin]) & (starts[at] == starts[origin])]] = False
    return later


def _spans(marks: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, starts and lengths of marked windows that follow one another."""
    at = np.flatnonzero(marks)
    i, s = ids[at], starts[at]
    new = np.ones(len(at), bool)
    new[1:] = (i[1:] != i[:-1]) | (s[1:] != s[:-1] + 1)
    begin = np.flatnonzero(new)
    return i[begin], s[begin], np.diff(np.append(begin, len(at)))


def _pack(width: int, anchor_words: int):
    """Documents in; for each run of windows with one minimiser a packed row.
    Windows whose first copy lies in the same batch need not travel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.steps(batch, "text"):
                part = part.take(pa.compute.sort_indices(part.column("id")))
                found = words.find_words(part.column("text"))
                inside = words.inside_documents(found.first, width)
                if not inside.any():
                    continue
                hashes = found.hashes()
                anchors = words.runs_hash(hashes, anchor_words)
                place = _first_smallest(anchors, width - anchor_words + 1)[inside]
                at = np.flatnonzero(inside)
                doc = found.documents()[at]
                ids, start = part.column("id").to_numpy(zero_copy_only=False)[doc], at - found.first[doc]
                codes = words.runs_hash(hashes, width)[inside]
                known = _later(codes, ids, start)
                new = np.ones(len(at), bool)
                new[1:] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
                begin = np.flatnonzero(new)
                count = np.diff(np.append(begin, len(at)))
                send = np.add.reduceat(~known, begin, dtype=np.int64) > 0
                rows, sizes = begin[send], count[send]
                packed = codes[np.repeat(send, count)]
                yield _rows(anchors[place[rows]], ids[rows], start[rows], sizes, words.binary_rows(packed.view(np.uint8), np.append(0, np.cumsum(sizes)) * 8))
                if not send.all():
                    i, s, n = _spans(np.repeat(~send, count), ids, start)
                    yield _rows(words.mix((i + s).astype(np.uint64)), i, s, n, pa.nulls(len(i), pa.binary()))

    return run


def _rows(anchor: np.ndarray, *rest) -> pa.RecordBatch:
    return pa.record_batch([pa.array(anchor.view(np.int64)), *map(pa.array, rest)], ["anchor", "id", "start", "windows", "packed"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by (anchor, id, start) in; windows with an earlier copy out.
    Only the distinct windows of the anchor at hand stay in memory."""
    last, seen = None, [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, ids, start, count = (batch.column(i).to_numpy() for i in range(4))
        packed = batch.column(4)
        sent = packed.is_valid().to_numpy(zero_copy_only=False)
        if not sent.all():
            yield pa.record_batch([pa.array(x[~sent]) for x in (ids, start, count)], ["id", "start", "windows"])
            anchor, ids, start, count, packed = anchor[sent], ids[sent], start[sent], count[sent], packed.filter(pa.array(sent))
        if not len(anchor):
            continue
        same = anchor[1:] == anchor[:-1]
        use = np.append(same, True) | np.append(anchor[0] == last, same) | (anchor == anchor[-1])
        bounds = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
        codes = np.frombuffer(packed.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(np.uint64)[np.repeat(use, count)]
        anchor, ids, start, count = anchor[use], ids[use], start[use], count[use]
        each = np.repeat(np.arange(len(count)), count)
        place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        if anchor[0] != last:
            seen = [x[:0] for x in seen]
        n = len(seen[0])
        codes, own, place = (np.concatenate(x) for x in zip(seen, (codes, ids[each], place), strict=True))
        later = _later(codes, own, place)
        i, s, c = _spans(later[n:], own[n:], place[n:])
        yield pa.record_batch([pa.array(x) for x in (i, s, c)], ["id", "start", "windows"])
        keep = ~later & np.append(np.full(n, anchor[0] == anchor[-1]), anchor[each] == anchor[-1])
        last, seen = anchor[-1], [codes[keep], own[keep], place[keep]]


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Windows with an earlier copy, as (id, start, windows): ``windows``
    consecutive ones, the first of which starts at word ``start``. Earlier is
    a smaller id, or the same document and a smaller start."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    runs = rows.mapInArrow(_pack(width, anchor_words), _RUNS)
    return runs.repartition("anchor").sortWithinPartitions("anchor", "id", "start").mapInArrow(_match, _SPANS)


def _cut(text: str, width: int, column: int, spans: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.steps(batch, text):
                found = words.find_words(part.column(column))
                counts, removed, texts = found.counts(), np.zeros(part.num_rows, np.int64), part.column(column)
                lists = part.column(spans)
                hit = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False))
                if len(hit):
                    new = texts.to_pylist()
                    for i in hit.tolist():
                        gone = np.zeros(counts[i] + 1, np.int64)
                        for span in lists[i].as_py():
                            gone[span["start"]] += 1
                            gone[min(counts[i], span["start"] + span["windows"] + width - 1)] -= 1
                        kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                        removed[i] = counts[i] - len(kept)
                        new[i] = _join(found, kept + found.first[i])
                    texts = pa.array(new, texts.type)
                columns = [texts if j == column else part.column(j) for j in range(part.num_columns) if j != spans]
                names = [x for j, x in enumerate(part.schema.names) if j != spans]
                yield pa.record_batch([*columns, pa.array(counts), pa.array(removed)], [*names, "n_words", "n_removed"])

    return run


def _join(found: words.Words, kept: np.ndarray) -> str:
    """Kept words with the white space between them; one space over a gap."""
    if not len(kept):
        return ""
    gap = np.flatnonzero(np.diff(kept) > 1)
    begin, end = found.starts[kept[np.append(0, gap + 1)]], found.ends[kept[np.append(gap, len(kept) - 1)]]
    return b" ".join(found.data[a:b].tobytes() for a, b in zip(begin, end, strict=True)).decode()


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Every document without the words that a repeated window covers.

    All columns stay, with the rest of the text in ``text_column``; ``n_words``
    (words before) and ``n_removed`` follow and take the place of columns of
    the same names.
    """
    docs = docs.drop("n_words", "n_removed")
    key, spans = unused_name(docs, "span_id"), unused_name(docs, "spans")
    found = repeated_spans(docs, id_column, text_column, width, anchor_words)
    found = found.groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("start", "windows")).alias(spans))
    joined = docs.join(found, docs[id_column] == found[key], "left").drop(key)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut(text_column, width, docs.columns.index(text_column), len(docs.columns)), schema)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words repeated passages cover, and a digest of
    the words that are left."""
    left = remove_repeats(read_documents(spark, tables).select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
