"""Mixing and comparing sources, against plain Python on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedrank.llm import divergence, mixing

SCHEMA = "doc_id long, text string, lang string, source string, Value int, size int"


def corpus(seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for i in range(600):
        source = draw.choices(["a", "b", "é", "Z", None, ""], [300, 60, 20, 20, 5, 5])[0]
        words = [f"w{chr(97 + min(25, int(draw.expovariate(0.2))))}{chr(97 + draw.randrange(3)) if source == 'b' else ''}" for _ in range(draw.choice([0, 1, 5, 30, 200]))]
        rows.append((i, draw.choice([" ", "\n\t", ", "]).join(words), draw.choice(["en", "de", None]), source, 1, 2))
    rows += [(None, None, None, None, 1, 2), (7, "WA wa\x85wa É é", "en", "a", 1, 2), (7, "WA wa\x85wa É é", "en", "a", 1, 2), (8, "x" * 300_000 + " wa" * 100_000, "en", "b", 1, 2)]
    return [*rows, *((9000 + i, "lone", "fr", s, 1, 2) for i, s in enumerate("xy"))]


def audited(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in documents:
        kept = {t for t, n in documents[lang].items() if n >= least}
        groups = {s: {t: n for t, n in c.items() if t in kept} for (x, s), c in counts.items() if x == lang}
        whole = Counter()
        for c in groups.values():
            whole.update(c)
        share = lambda c: {t: 1 + 1_000_000_000 * (c.get(t, 0) + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        shares, usual = {s: share(c) for s, c in groups.items()}, share(whole)
        for s, p in shares.items():
            parts = {"pair": [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]}
            parts["term"] = [(-apart(p[t], usual[t]), t.encode()) for t in groups[s] if groups[s][t] and p[t] > usual[t]]
            for part, found in parts.items():
                for rank, (value, item) in enumerate(sorted(found)[: top if part == "term" else None], 1):
                    out.add((lang, s, part, item.decode(), -value, rank))
    return out


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.pmod(F.xxhash64(term), F.lit(9))])
def test_audit_equals_plain_counting(spark, digest, monkeypatch):
    """With nine digests only, nearly every term shares its own with others."""
    monkeypatch.setattr(divergence, "BLOCK_SHARES", 40)
    rows = corpus()
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), digest=digest, top=4).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == audited(rows, 10, 4)


def test_audit_without_terms_or_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "en", "a", 1, 2), (2, "one", "en", "b", 1, 2), (3, "", None, None, 1, 2)]
    got = {tuple(r) for r in divergence.audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def shared_out(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by handing out the rest until no source is above its limit."""
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in full]
        rest = (total - sum(full.values())) / (sum(weights[s] for s in free) or 1)
        over = {s: most * sizes[s] for s in free if rest * weights[s] > most * sizes[s]}
        if not over:
            return full | {s: rest * weights[s] for s in free}
        full |= over


def test_mix_meets_its_targets(spark):
    rows = [r[:3] + (r[3] if i % 7 else "rare",) + r[4:] for i, r in enumerate(corpus()) if r[0] != 8]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = mixing.cycled_weights(docs)
    names = sorted({r[3] for r in rows} - {None}, key=str.encode) + [None]
    assert {r.source: r.weight for r in weights.collect()} == {s: i % 3 + 1 for i, s in enumerate(names)}
    mixed = mixing.mix_sources(docs, weights)
    got = mixed.collect()
    sizes = Counter({s: 0 for s in names})
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    targets = shared_out(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, 3)
    assert len(got) == len(rows) and any(targets[s] == 3 * sizes[s] for s in names)
    taken = Counter()
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= -(-rate // 1) <= 3
        taken[r.source] += r.size * r.copies
    largest = {s: max((r.size for r in got if r.source == s), default=0) for s in names}
    assert all(abs(taken[s] - targets[s]) <= max(largest[s], 0.02 * targets[s]) for s in names)
    again = mixing.mix_sources(docs.repartition(7), weights).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mixing.emit_copies(mixed).count() == sum(r.copies for r in got)


def test_mix_of_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(none, mixing.cycled_weights(none)).count() == 0
    docs = spark.createDataFrame([(1, None, "en", None, 1, 2), (2, " \n", "en", "a", 1, 2)], SCHEMA)
    assert {(r.size, r.target, r.copies) for r in mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()} == {(0, 0.0, 0)}
    docs = spark.createDataFrame([(1, "one two", "en", "a", 1, 2), (2, "three", "en", "b", 1, 2)], SCHEMA)
    only = mixing.mix_sources(docs, spark.createDataFrame([("a", 1)], "source string, weight int")).collect()
    assert {(r.source, r.target) for r in only} == {("a", 3.0), ("b", 0.0)}
