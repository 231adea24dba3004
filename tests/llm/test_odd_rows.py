"""Leaks, line counts and licence phrases against brute force, with long texts and repeated rows."""

from __future__ import annotations

import random
import re

from feedrank.llm.leaks import SHARE, SPAN, STRETCH, find_leaks
from feedrank.llm.licences import licence_labels
from feedrank.llm.line_rules import judge_lines


def leaks(doc: list[str], item: list[str]) -> bool:
    """Whether some alignment holds a stretch with enough equal words."""
    size = min(STRETCH, len(item))
    least = size * (SHARE if len(item) >= SPAN else 1)
    for shift in range(size - len(item), len(doc) - size + 1):
        low, high = max(0, -shift), min(len(item), len(doc) - shift)
        same = [doc[i + shift] == item[i] for i in range(low, high)]
        if any(sum(same[i : i + size]) >= least for i in range(len(same) - size + 1)):
            return True
    return False


def test_leaks_match_brute_force(spark):
    draw = random.Random(8)
    some = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = {n: some(draw.choice([2, 7, 12, 14, 16, 25, 60])) for n in range(40)}
    docs = {}
    for n in range(600):
        item = items[draw.randrange(40)]
        start = draw.randrange(max(1, len(item) - 15))
        changed = draw.choice([0, 0.1, 0.2, 0.3, 0.4])
        passage = [w if draw.random() >= changed else "other" for w in item[start : start + draw.randrange(12, 40)]]
        docs[n] = some(draw.randrange(20)) + passage + some(draw.randrange(20))
    docs[600] = some(300_000) + items[3] + some(5)
    rows = [(n, " ".join(x), "own") for n, x in docs.items()]
    # A repeated row is found again; a column of the result's name does no harm.
    got = find_leaks(
        spark.createDataFrame([*rows, rows[600]], "doc_id long, text string, item_id string"),
        spark.createDataFrame([(n, " ".join(x), 1) for n, x in items.items()], "item_id long, text string, doc_id int"),
    ).collect()
    expected = {(d, i) for d, doc in docs.items() if d < 600 for i, item in items.items() if leaks(doc, item)}
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id < 600} == expected and 200 < len(expected) < 600
    assert sum((r.doc_id, r.item_id) == (600, 3) for r in got) == 2


def counts(text: str | None) -> tuple:
    """The base counts of a text, told plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {x: 0 for x in windows}
    for x in windows:
        often[x] += 1
    repeated = {i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_base_counts_match_a_plain_count(spark):
    draw = random.Random(9)
    marks = ["a", "bb", "é", "\U0001f600", "#", "x|y", "<b>", "\n", "\n", "\t", " ", "\x1c", "\r\n", "$5"]
    texts = [" ".join(draw.choice(marks + [f"w{draw.randrange(size)}" for _ in range(60)]) for _ in range(n)) for n in (1, 40, 49, 50, 51, 90, 300) for size in (3, 30, 3000)]
    texts += [None, "", " \n\t ", "word", "a b c a b c", "same line\nsame line\n\n\nsame line", texts[-1], " ".join(f"w{draw.randrange(10**6)}" for _ in range(200_000)), "x" * 500_000]
    rows = [(n, text) for n, text in enumerate(texts)]
    got = judge_lines(spark.createDataFrame([*rows, rows[3]], "doc_id long, text string"))
    got = got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == len(texts) + 1
    assert [(r.doc_id, tuple(r)[1:7]) for r in got if tuple(r)[1:7] != counts(texts[r.doc_id])] == []
    assert not any(r.kept and r.base_failed for r in got)


def phrases(text: str | None) -> tuple:
    """Words, places of licence phrases, the outermost ones, and their labels."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    known = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [(i, label) for phrase, label in known.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_licence_phrases_match_a_plain_search(spark, scratch):
    draw = random.Random(10)
    parts = ["cc", "by", "CC-BY", "cc by", "General Public", "license", "LICENSE,", "all rights", "reserved", "All\nRights\tReserved.", "é", "\u212a", "x1", "--", "general"]
    texts = [draw.choice([" ", "-", "\n"]).join(draw.choices(parts, k=n)) for n in (1, 2, 3, 5, 8, 20, 60) for _ in range(30)]
    texts += [None, "", "...", "cc", "by", texts[-1], "word " * 300_000 + "cc by"]
    rows = [(n, text) for n, text in enumerate(texts)]
    spark.createDataFrame([*rows, rows[50]], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = licence_labels(spark, scratch).collect()
    assert len(got) == len(texts) + 1
    assert [(r.doc_id, tuple(r)[1:6]) for r in got if tuple(r)[1:6] != phrases(texts[r.doc_id])] == []
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
