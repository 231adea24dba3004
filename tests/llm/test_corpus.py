"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedrank.llm import grading, words
from feedrank.llm.components import connected_components
from feedrank.llm.html_tree import Tree, align
from feedrank.llm.leaks import find_leaks
from feedrank.llm.licences import SuffixAutomaton, find_licences
from feedrank.llm.line_rules import judge_lines
from feedrank.llm.main_text import extract_main_text, main_text
from feedrank.llm.near_copies import group_near_copies
from feedrank.llm.packing import pack
from feedrank.llm.quality import fit_quality, judge_quality
from feedrank.llm.repeats import remove_repeats
from feedrank.llm.revisits import resolve_revisits
from feedrank.llm.toxicity import fit_severity, grade_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int"


def some_words(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, repeats inside a text, odd rows."""
    base = some_words(1, 200)
    texts = [" ".join(base), " ".join(base), " ".join(base[:195] + some_words(2, 5)), " ".join(some_words(3, 40) + base[50:90] + some_words(4, 30))]
    texts += [" ".join(some_words(5, 25) * 3), "", None, "one", "one", "ha " * 60, "  \n\t ", " ".join(some_words(6, 3000, 40)), "a\x85b c É é"]
    rows = [(i, t, "en", "s", len(t or ""), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, None, None)], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_words_and_hashes():
    texts = ["", None, " a  b\n", "ab", "ab\x85c É", "x" * 200_000 + " ab"]
    found = words.find_words(pa.array(texts))
    expected = [w for t in texts for w in (t or "").encode().split()]
    assert [found.data[a:b].tobytes() for a, b in zip(found.starts, found.ends, strict=True)] == expected
    hashes = found.hashes().tolist()
    assert len(set(zip(expected, hashes, strict=True))) == len(set(expected)) == len(set(hashes))


def test_long_words_of_one_pattern_differ():
    """Doubling patterns (ab, abba, abbabaab...) defeat sums of powers."""
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
        one, other, upper, lower = words.find_words(pa.array([a, b, a.upper(), a])).hashes(lower=True).tolist()
        assert one != other and one == upper == lower


def test_visits_grow_with_the_rows_of_a_key(spark):
    """A cloud of many copies is visited, not paired with row by row."""
    from feedrank.llm.near_copies import _visits

    rows = lambda n: spark.createDataFrame([(i, 1, 0) for i in range(n)] + [(10_000 + i, 1, 10_000 + i % 3) for i in range(9)], "id long, key long, cloud long")
    few, many = (_visits(rows(n)).collect() for n in (50, 5_000))
    assert sorted(few) == sorted(many) and len(many) == 9 + 2 * 3 + 3


def test_repeated_passages_match_brute_force(docs):
    got = {r.doc_id: r for r in remove_repeats(docs).collect() if r.doc_id is not None}
    seen: set[tuple] = set()
    for i, text in sorted(texts_of(docs).items()):
        own = text.encode().split()
        gone = [False] * len(own)
        for s in range(len(own) - 19):
            window = tuple(own[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(own), sum(gone))
        assert (got[i].text or "").encode().split() == [w for w, x in zip(own, gone, strict=True) if not x]
    assert got[0].start == 7


def test_windows_with_half_a_hash_in_common_are_no_repeats(spark):
    """One passage with many different words after it; those kept here agree in
    the upper half of their window's hash."""
    passage = " ".join(some_words(9, 19))
    texts = [f"{passage} x{i}" for i in range(300_000)]
    codes = words.runs_hash(words.find_words(pa.array(texts)).hashes(), 20)[::20] >> np.uint64(32)
    _, group, count = np.unique(codes, return_inverse=True, return_counts=True)
    rows = [(int(i), texts[i]) for i in np.flatnonzero(count[group] > 1)]
    assert len(rows) > 4
    assert {r.n_removed for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_near_copies_match_brute_force(spark, docs):
    for k in (2, 5):
        sets = {}
        for i, text in texts_of(docs).items():
            own = text.lower().encode().split()
            sets[i] = {tuple(own[j : j + k]) for j in range(max(1, len(own) - k + 1))} if own else set()
        name = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        name[a] = name[b] = min(name[a], name[b])
        got = {r.id: (r.n_shingles, r.component) for r in group_near_copies(docs, shingle_words=k).collect()}
        assert got == {i: (len(sets[i]), name[i]) for i in sets}


def test_a_cloud_of_loose_copies_is_linked_as_by_brute_force(spark):
    """Copies with many changed words: some are linked through others only."""
    base, draw = some_words(7, 100), random.Random(8)
    texts = []
    for i in range(60):
        own = list(base)
        for place in draw.sample(range(100), draw.randrange(0, 14)):
            own[place] = f"x{i}-{place}"
        texts.append(own)
    sets = [set(zip(t, t[1:], strict=False)) for t in texts]
    name = list(range(60))
    for _ in range(8):
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.id: r.component for r in group_near_copies(rows, shingle_words=2).collect()} == dict(enumerate(name))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, i) for i in range(51, 70)] + [(90, 80), (80, 90), (85, 85)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(50, 70), 50), 90: 80, 80: 80, 85: 85}


def test_leaks_are_found_with_changed_words(spark, docs):
    item = some_words(20, 40)
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(some_words(21, 80) + item + some_words(22, 9))), (2, ", ".join(changed).upper()), (3, " ".join(some_words(23, 300))), (4, None), (5, "one two three four five six seven")]
    items = [(7, " ".join(item)), (8, None), (9, ""), (10, "Two three, four five six seven!"), (11, " ".join(item))]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_chars=200)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 7), (1, 11), (2, 7), (2, 11), (5, 10)}


def test_leaks_are_found_whichever_words_are_changed(spark):
    """All ways to change a quarter of the words, and items of one to five words."""
    rows, items = [], [(n, " ".join(some_words(40 + n, n))) for n in (1, 3, 5, 12, 16)]
    for n, text in items:
        for places in itertools.combinations(range(n), n // 4 if n >= 12 else 0):
            rows.append((n * 10_000 + len(rows), " ".join(["before", *("other" if i in places else w for i, w in enumerate(text.split())), "after"])))
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id // 10_000 == r.item_id} == {(i, i // 10_000) for i, _ in rows}
    assert len(rows) == 3 + 220 + 1820


def test_suffix_automaton_matches_brute_force():
    draw = random.Random(1)
    for _ in range(100):
        known = [[draw.randrange(3) for _ in range(draw.randrange(1, 12))] for _ in range(3)]
        text = [draw.randrange(4) for _ in range(20)]
        runs = {tuple(s[i:j]) for s in known for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        longest = [max(n for n in range(end + 1) if n == 0 or tuple(text[end - n : end]) in runs) for end in range(21)]
        expected = [(e, longest[e]) for e in range(1, 21) if longest[e] and (e == 20 or longest[e + 1] != longest[e] + 1)]
        assert [(end, n) for end, n, _ in SuffixAutomaton(known).longest_runs(text, 1)] == expected


def test_licences_in_whole_and_in_part(spark):
    rows = [
        (1, "Text. Licensed under the Apache License, Version 2.0. More"), (2, "(c) me. ALL rights\nreserved; cc-by all rights reserved"), (3, None),
        (4, "Permission is hereby granted, free of charge"), (5, "under the GNU General Public License, version 3"),
    ]
    got = {r.doc_id: {(m.label, m.start) for m in r.licences} for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: {("apache-2.0", 1)}, 2: {("reserved", 2), ("cc-by", 5), ("reserved", 7)}, 3: set(), 4: set(), 5: {("gpl", 3), ("gpl-3.0", 0)}}


def test_line_rules(docs, spark):
    for row in judge_lines(docs).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        triples = Counter(zip(own, own[1:], own[2:], strict=False))
        covered = {i + j for i in range(len(own) - 2) for j in range(3) if triples[tuple(own[i : i + 3])] > 1}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
    prose = " ".join(some_words(30, 60)) + "."
    menu = "Home | News | Shop | About\n" * 20
    rows = spark.createDataFrame([(1, prose), (2, f"{prose}\n{menu.replace('Home', 'x')}"), (3, f"{prose}\nAccept all cookies")], "doc_id long, text string")
    got = {r.doc_id: r for r in judge_lines(rows).collect()}
    assert got[1].kept and got[3].kept and not got[2].kept and got[3].clean_text == prose and got[2].n_dup_lines == 19


def test_prose_may_mention_boilerplate_phrases(spark):
    prose = f"{' '.join(some_words(31, 60))} changed its privacy policy {' '.join(some_words(32, 20))}."
    footer = "Copyright Example Press. All rights reserved. Privacy policy"
    row = judge_lines(spark.createDataFrame([(1, f"{prose}\n{footer}")], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == prose


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, kind = pack(docs.where("doc_id is not null").repartition(3), path, length=256)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    whole: dict[int, dict[int, list[int]]] = {}
    at = 0
    for row in rows:
        assert row.sequence_id * 256 + row.offset == at and row.offset + row.length <= 256
        at += row.length
        whole.setdefault(row.doc_id, {})[row.start] = np.frombuffer(row.ids, kind).tolist()
    for i, text in texts_of(docs).items():
        assert [x for _, part in sorted(whole[i].items()) for x in part] == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_word_ids_equal_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    from feedrank.llm.tokens import _WordIds

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known = _WordIds(tokenizer, "<u2")
    for text in ("The<|endoftext|>x it's I'M", "Straße ÄÖÜ, İstanbul ΣΑΣ x 4.5!!", "µª º ,, -. a-. b_c.", "ﬁ Å a\x1fb", "***a*** b|c"):
        assert np.frombuffer(b"".join(map(known.__getitem__, text.encode().split())), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_main_text(spark):
    parts = '<nav><a>Menu</a></nav><div class="content"><h1>T&amp;amp;</h1><p>One <i>t</i>wo{n}<p>three<br>four</div><div class="sidebar">s</div><div class="box">Our site</div><form>f</form><section id="comments"><p>hi</section>'
    pages = [(i, "http://a.org/x", f"<html><body>{parts.replace('{n}', str(i))}</body>") for i in range(5)] + [(6, None, "<p>a<b"), (7, "http://a.org/", None), (7, "http://b.org/", "")]
    got = sorted((r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())
    assert got == [*((i, f"T&amp; One two{i} three four") for i in range(5)), (6, "a<b"), (7, ""), (7, "")]
    assert main_text("<header>H</header><article><header>Title</header>a<script>x</script><aside>b</aside></article><p>c") == "Title a"


def test_recurring_text_inside_articles_is_left_out(spark):
    """Made-up pages; no name gives away the notice, the links or the box."""
    extra = "<p>Read more stories in our app</p><ul><li>Home<li>News</ul><div class='x'>Box</div>"
    pages = [(i, f"http://a.org/{i}", f"<article><h2>Summary</h2><p>story {i}</p>{extra}</article>") for i in range(6)]
    pages += [(i, f"http://copies.org/{i}", f"<p>{i}</p><article><p>one text on every page</p></article>") for i in range(6, 10)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Summary story {i}" for i in range(6)}, **dict.fromkeys(range(6, 10), "one text on every page")}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='layout has-sidebar'><article><p>a story</article><div class='sidebar'>links</div></div>", "a story"),
        ("<div class='sidebar-layout'><article><p>a story</article><aside><article>a card</article></aside></div>", "a story"),
        ("<form action='/page'><nav>menu</nav><div><p>a story</div></form>", "a story"),
        ("<form><article>a story</article></form><form>name <input></form>", "a story"),
        ("<article class='post no-comments'>a story</article>", "a story"),
        ("<article>a card</article><div><p>a long story that has no mark of its own</div>", "a card a long story that has no mark of its own"),
        ("<article></article><div class='ad'>buy</div><nav>menu</nav>", ""),
    ],
)
def test_layout_and_cards_do_not_hide_the_story(html, text):
    """Made-up pages."""
    assert main_text(html) == text


def test_a_story_that_two_pages_share_survives(spark):
    story = "<p>it was a dark and stormy night<p>the rain fell in torrents<p>except at occasional intervals"
    pages = [(i, f"http://a.org/{i}", f"<div>{story if i < 2 else 'another one'}<p>page {i}</div>") for i in range(3)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0].startswith("it was a dark and stormy night the rain") and got[1].endswith("intervals page 1")


def test_alignment_matches_brute_force():
    """Small random trees; the number of pairs is found by trying all alignments."""
    draw = random.Random(4)

    def most(a, b, x, y):
        pairs = [(i, j) for i in a.children[x] for j in b.children[y] if a.labels[i] == b.labels[j]]
        best = 0
        for n in range(len(pairs) + 1):
            for chosen in itertools.combinations(pairs, n):
                if all(p[0] < q[0] and p[1] < q[1] for p, q in itertools.pairwise(chosen)):
                    best = max(best, sum(1 + most(a, b, i, j) for i, j in chosen))
        return best

    for _ in range(200):
        a, b = (Tree([draw.choice("ab") if i else "page" for i in range(n)], [draw.randrange(i) if i else -1 for i in range(n)]) for n in (draw.randint(1, 7), draw.randint(1, 7)))
        found = align(a, b)
        used = [x for x in found if x >= 0]
        assert len(used) == len(set(used)) == 1 + most(a, b, 0, 0)
        assert all(other < 0 or a.labels[i] == b.labels[other] and (i == 0 or found[a.parents[i]] == b.parents[other]) for i, other in enumerate(found))


def test_deep_pages_can_be_aligned():
    deep = Tree(["page"] + ["div"] * 5000, list(range(-1, 5000)))
    assert align(deep, Tree(deep.labels[:4000], deep.parents[:4000])) == [*range(4000), *[-1] * 1001]
    assert main_text("<div>" * 5000 + "a story") == "a story"


def test_template_without_telling_names(spark):
    """Made-up pages whose box moves, as some have a list before it; by its path
    alone it could not be told from the story."""
    page = lambda i: f"<div>{'<ul><li>extra ' + str(i) + '</ul>' if i % 3 == 0 else ''}<div>story {i}</div><div>Our site</div></div>"
    pages = [(i, f"http://a.org/{i}", page(i)) for i in range(9)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"extra {i} story {i}" if i % 3 == 0 else f"story {i}" for i in range(9)}


def test_empty_and_odd_pages_do_not_hide_the_template(spark):
    """Made-up pages; the first of them in any order lack the recurring box."""
    box = "<div class='z'>Our site</div>"
    pages = [(i, f"http://a.org/{i}", f"<div class='c'>text {i}</div>{box}") for i in range(6)]
    pages += [(6, "http://a.org/6", ""), (7, "http://a.org/7", "<p>bare"), (8, "http://a.org/8", "<div class='a'>other</div>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"text {i}" for i in range(6)}, 6: "", 7: "bare", 8: "other"}


def test_revisits_take_the_latest_earlier_response(spark):
    rows, draw = [], random.Random(3)
    for i in range(300):
        tag = draw.choice(["a", "b"])
        rows.append((i, draw.choice(["http://A.org/p?x=1&utm_source=q", "https://a.org:443/p?x=1#top", "http://b.org"]), draw.randrange(200), draw.choice([200, 304, 304]), {"etag": tag, "content-length": str(i), "n": str(i)}))
    rows += [(900, None, 5, 304, None), (901, "http://a.org/p?x=1", 10_000, 304, None), (902, "http://new.org", 5, 304, {"etag": "a"})]
    records = spark.createDataFrame([(*r, f"body {r[0]}" if r[3] == 200 else None) for r in rows], "record_id long, url string, at long, status int, headers map<string,string>, body string")
    records = records.selectExpr("record_id", "url", "timestamp_seconds(at) captured_at", "status", "headers", "body")
    for slice_rows, body_rows in ((1_000_000, 100_000), (40, 3)):
        found = resolve_revisits(records, slice_rows, body_rows).collect()
        assert len(found) == sum(r[3] == 304 for r in rows)
        for row in found:
            _, url, at, _, headers = next(r for r in rows if r[0] == row.record_id)
            same = lambda x: x and url and ("a.org" in x.lower()) == ("a.org" in url.lower()) and "new" not in url
            full = max(((r[2], r[0], r[4]) for r in rows if r[3] == 200 and same(r[1]) and r[2] < at), default=None)
            if full is None:
                assert row.outcome == "missing" and row.body is None
            elif headers and headers["etag"] != full[2]["etag"]:
                assert row.outcome == "mismatch" and row.origin_id is None
            else:
                assert (row.outcome, row.origin_id, row.body) == ("resolved" if headers else "unchecked", full[1], f"body {full[1]}")
                assert row.headers["content-length"] == str(full[1]) and row.headers["n"] == (headers or full[2])["n"]


def test_revisits_in_thousands_of_slices(spark):
    """Made-up records of one URL, captured every second, a slice for each."""
    records = spark.range(5_000).selectExpr(
        "id record_id", "'http://a.org/' url", "timestamp_seconds(id) captured_at", "if(id % 7 = 0, 200, 304) status", "cast(null as map<string,string>) headers", "if(id % 7 = 0, concat('body ', id), null) body"
    )
    got = resolve_revisits(records, slice_rows=1).selectExpr("count(*)", "sum(int(origin_id = record_id - record_id % 7 and body = concat('body ', origin_id)))").first()
    assert tuple(got) == (4_285, 4_285)


def test_classifiers_on_held_out_rows(spark):
    """Made-up insults and junk marks; the labels of half the rows are held out."""
    rows, labels = [], []
    for i in range(1200):
        own = some_words(1000 + i, 60, 800)
        toxic, junk = i % 5 == 0, i % 7 == 0
        if toxic:
            own[3 : 3 + 1 + i % 3] = ["scoundrel", "rascal", "knave"][: 1 + i % 3]
        text = " ".join(f"{w}***" if junk else w for w in own)
        rows.append((i, text, "en", f"s{i % 3}", len(text), 1))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(5000, None, None, None, None, None), (None, "", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    known = spark.createDataFrame(labels[:600], "doc_id long, quality int, toxic int")
    graded = {r.doc_id: r for r in grade_toxicity(docs, fit_severity(docs, known)).collect()}
    judged = {r.doc_id: r for r in judge_quality(docs, fit_quality(docs, known)).collect()}
    assert len(graded) == len(judged) == 1202
    assert np.mean([graded[i].toxic == bool(t) for i, _, t in labels[600:]]) > 0.95
    assert np.mean([judged[i].kept == bool(q) for i, q, _ in labels[600:]]) > 0.95
    assert graded[610].severity != graded[601].severity


def test_ordered_cuts_and_weights_recover_grades():
    draw = np.random.default_rng(5)
    on = draw.random((3000, 6)) < 0.5
    score = on @ np.array([2.0, 1.5, 1.0, -1.0, 0, 0])
    grades = (score > 1).astype(int) + (score > 3)
    rows = grading.Rows(np.append(0, np.cumsum(on.sum(axis=1))), np.nonzero(on)[1])
    model = grading.fit(rows, grades, 3)
    above = model.above(rows.sums(model.weights))
    assert model.cuts[0] < model.cuts[1] and np.mean((above > 0.5).sum(axis=1) == grades) > 0.9


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        remove_repeats(none), group_near_copies(none), find_licences(none), judge_lines(none), pack(none, path)[0], grade_toxicity(none, fit_severity(none, labels)),
        judge_quality(none, fit_quality(none, labels)), find_leaks(none, spark.createDataFrame([], "item_id long, text string")),
        extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        resolve_revisits(spark.createDataFrame([], "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, tables_small):
    import corpus_pipeline
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{tables_small}/documents.parquet").withColumn("kept", F.lit("own")).withColumn("n_words", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables_small).checkpoint()
        assert sorted(after.columns) == sorted(docs.columns) and 0 < after.count() <= docs.count()
        docs = after
    assert corpus_pipeline.run(spark, tables_small).select("doc_id").distinct().count() == docs.count()
