"""Find licence wording in texts, whole or in parts.

A suffix automaton holds every run of words of all licence templates. Reading a
text through it gives, at each word, the longest run ending there that some
template has. Long runs of one template that follow each other closely form a
span; a span that covers enough of the template gives its label.

Words are runs of letters and digits, with A-Z as a-z. Only stretches made of
template words can hold a long run, so only these are read word by word.

What holds in odd cases: a null or empty text has no words and no match; every
row gets its own result, also where ids are null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm import words
from feedrank.llm.licence_texts import PHRASES, TEMPLATES
from feedrank.llm.tables import read_documents

#: Shorter runs say nothing.
RUN_WORDS = 4
#: Words of other text that a span may hold between two runs.
GAP_WORDS = 12
#: The share of a template that a span must cover.
COVERED = 0.6

MATCH = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("words", T.LongType()),
    T.StructField("share", T.DoubleType()),
    T.StructField("phrase", T.BooleanType()),
])


class SuffixAutomaton:
    """All runs of items of several sequences.

    ``ends[state]`` has, by sequence, a place where the state's runs end.
    """

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, item in enumerate(sequence):
                last = self._extend(last, item)
                self.ends[last].setdefault(number, place + 1)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, place)

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, item: int) -> int:
        """The state of exactly ``state``'s longest run and ``item``."""
        to = self.next[state][item]
        if self.length[to] == self.length[state] + 1:
            return to
        new = self._state(self.length[state] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = new
        while state >= 0 and self.next[state].get(item) == to:
            self.next[state][item] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, item: int) -> int:
        if item in self.next[last]:
            return self._split(last, item)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and item not in self.next[last]:
            self.next[last][item] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, item)
        return new

    def longest_runs(self, items: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """``(end, length, state)`` of each run that cannot be made longer."""
        state = length = 0
        for i, item in enumerate(items):
            if item not in self.next[state]:
                if length >= least:
                    yield i, length, state
                while state and item not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if item in self.next[state]:
                state, length = self.next[state][item], length + 1
        if length >= least:
            yield len(items), length, state


class _Scanner:
    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        found = words.find_words(pa.array([text for _, text in templates] + list(phrases)), words.MARKS)
        hashes = found.hashes(lower=True)
        self.known, ids = np.unique(hashes, return_inverse=True)
        sequences = [ids[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.labels = [label for label, _ in templates]
        self.templates = sequences[: len(templates)]
        self.phrases = list(zip(phrases.values(), sequences[len(templates) :], strict=True))
        self.automaton = SuffixAutomaton(self.templates)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known >> np.uint64(48)] = True

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The template word that each word is; -1 for all others."""
        out = np.full(len(hashes), -1)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        same = self.known[place] == hashes[at]
        out[at[same]] = place[same]
        return out

    def find_phrases(self, ids: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, tuple]]:
        for label, phrase in self.phrases:
            here = words.inside_documents(first, len(phrase))
            for j, item in enumerate(phrase):
                here = here & (ids[j : j + len(here)] == item)
            at = np.flatnonzero(here)
            for doc, start in zip((np.searchsorted(first, at, "right") - 1).tolist(), at.tolist(), strict=True):
                yield doc, (label, start - int(first[doc]), len(phrase), 1.0, True)

    def find_templates(self, ids: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Chains the long runs of each document and template."""
        known = np.concatenate([[False], ids >= 0, [False]])
        edge = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        edge = edge[edge[:, 1] - edge[:, 0] >= RUN_WORDS]
        spans: dict[tuple[int, int], list[int]] = {}
        done = []
        for a, b in edge.tolist():
            doc = int(np.searchsorted(first, a, "right")) - 1
            while a < b:  # a stretch may go on into the next documents
                stop = min(b, int(first[doc + 1]))
                for end, length, state in self.automaton.longest_runs(ids[a:stop].tolist(), RUN_WORDS):
                    end += a
                    for number, place in self.automaton.ends[state].items():
                        span = spans.get((doc, number))
                        new = length if span is None else min(length, place - span[2])
                        if span is None or end - length - span[1] > GAP_WORDS or new <= 0:
                            if span:
                                done.append((doc, number, span))
                            spans[doc, number] = [end - length, end, place, length]
                        else:
                            spans[doc, number] = [span[0], end, place, span[3] + new]
                a, doc = stop, doc + 1
        done += [(doc, number, span) for (doc, number), span in spans.items()]
        for doc, number, (start, end, _, covered) in done:
            share = covered / len(self.templates[number])
            if share >= COVERED:
                yield doc, (self.labels[number], start - int(first[doc]), end - start, min(1.0, share), False)


def _scan(templates: list[tuple[str, str]], phrases: dict[str, str], column: int, schema: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(templates, phrases)
        kind = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())])
        for batch in batches:
            for part in words.steps(batch, batch.schema.names[column]):
                found = words.find_words(part.column(column), words.MARKS)
                ids = scanner.ids(found.hashes(lower=True))
                matches: list[list[tuple]] = [[] for _ in range(part.num_rows)]
                for find in (scanner.find_phrases, scanner.find_templates):
                    for doc, match in find(ids, found.first):
                        matches[doc].append(match)
                names = kind.names
                rows = pa.array([[dict(zip(names, m, strict=True)) for m in sorted(x, key=lambda m: (m[1], m[0]))] for x in matches], pa.list_(kind))
                yield pa.record_batch([*part.columns, pa.array(found.counts()), rows], schema)

    return run


def find_licences(docs: DataFrame, text_column: str = "text", templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Every document with ``n_words`` and ``licences``: label, first word and
    length of each match, the share of the template it covers, and whether it is
    one of the short phrases. Columns of these names are replaced."""
    docs = docs.drop("n_words", "licences")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("licences", T.ArrayType(MATCH))])
    return docs.mapInArrow(_scan(templates, phrases, docs.columns.index(text_column), schema.names), schema)


def licence_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the licences it names or quotes, and where."""
    found = find_licences(read_documents(spark, tables).select("doc_id", "text"))
    phrases = F.filter("licences", lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["start"])
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
