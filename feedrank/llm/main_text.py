"""Take the main text out of web pages, with a wrapper learned for each host.

The parts of a page form a tree. All pages of a host are aligned with the host's most
frequent tree by simple tree matching, so that parts with the same role lie at the
same place; parts without a counterpart keep the path that leads to them. Text that
most pages have at one place is the host's template: whole parts, and single blocks
of some length inside parts that otherwise vary. What varies is content.

The template is left out of every page, and so are menus, adverts, forms and other
parts that go with a page by their names. Of the rest, a page's main text is that of
its article where this is a fair share, or else all of it.

What holds in odd cases: a null, empty or broken page gives what text it has, or
an empty one; a page without a host is read without a template; pages that say the
same count once for the template, and those that say nothing do not count; every
row gets its own result, also where ids are null or repeated.
"""

from __future__ import annotations

from collections.abc import Container, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm.html_tree import Page, Tree, align
from feedrank.llm.tables import read_table, unused_name

#: Text is constant if this share of a host's pages has it at the same place.
CONSTANT_SHARE = 0.6
#: Text that fewer pages share may as well be a story that was printed twice.
LEAST_PAGES = 4
#: Marked articles with less of a page's text are cards that lead elsewhere.
ARTICLE_SHARE = 0.3
#: Shorter blocks, such as headings, recur in articles too; they go with their part.
LEAST_BLOCK_WORDS = 4
#: Templates of up to this many hosts are sent to all executors; more are joined.
BROADCAST_HOSTS = 50_000


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _digest(*values: str) -> int:
    return int.from_bytes(blake2b("\0".join(values).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _places(page: Tree, usual: Tree | None) -> list[str]:
    """Where each part lies: its counterpart in the host's usual tree, or else the
    path of parts that leads to it."""
    counterpart = align(page, usual) if usual else [-1] * len(page.labels)
    places: list[str] = []
    for label, up, other in zip(page.labels, page.parents, counterpart, strict=True):
        places.append(str(other) if other >= 0 else f"{places[up] if up >= 0 else ''}/{_digest(label)}")
    return places


def _keys(blocks: list[tuple[int, int, bool]], places: list[str]) -> list[tuple[int, int]]:
    """For each block ``(part, digest, is long)``, what stands for its whole part and
    for the block alone, each with its place. A short block has no key of its own."""
    inside: dict[int, list[str]] = {}
    for part, text, _ in blocks:
        inside.setdefault(part, []).append(str(text))
    whole = {part: _digest(places[part], *texts) for part, texts in inside.items()}
    return [(whole[part], _digest(places[part], str(text)) if long else whole[part]) for part, text, long in blocks]


def _digests(page: Page) -> list[tuple[int, int, bool]]:
    return [(part, _digest(text), text.count(" ") >= LEAST_BLOCK_WORDS - 1) for part, text in page.blocks]


def _main_blocks(page: Page, constant: Container[int] = (), usual: Tree | None = None) -> str:
    """Text outside the template; that of the article, if it has a fair share."""
    keys = _keys(_digests(page), _places(Tree(page.labels, page.parents), usual)) if constant else [(0, 0)] * len(page.blocks)
    left = [(part, text) for (part, text), (whole, block) in zip(page.blocks, keys, strict=True) if not page.around[part] and whole not in constant and block not in constant]
    inside = [text for part, text in left if page.article[part]]
    enough = sum(map(len, inside)) >= ARTICLE_SHARE * sum(len(text) for _, text in left)
    return " ".join(inside if enough and inside else (text for _, text in left))


_OUTLINE = "host string, says long, labels array<string>, parents array<int>, blocks array<struct<part: int, text: long, long: boolean>>"


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page says, as a digest, its tree, and digests of its text."""
    kinds = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.struct([("part", pa.int32()), ("text", pa.int64()), ("long", pa.bool_())]))]
    for batch in batches:
        for i in range(0, batch.num_rows, 200):
            part = batch.slice(i, 200)
            pages = [Page(html) for html in part.column("html").to_pylist()]
            blocks = [[{"part": p, "text": t, "long": x} for p, t, x in _digests(page)] for page in pages]
            columns = [part.column("host").to_pylist(), [_digest(_main_blocks(page)) for page in pages], [page.labels for page in pages], [page.parents for page in pages], blocks]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["host", "says", "labels", "parents", "blocks"])


def _place_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each page's text, once it is aligned with the host's usual tree."""
    for batch in batches:
        keys = []
        for row in batch.select(["labels", "parents", "blocks", "usual"]).to_pylist():
            places = _places(Tree(row["labels"], row["parents"]), Tree(**row["usual"]))
            keys.append(sorted({key for both in _keys([(x["part"], x["text"], x["long"]) for x in row["blocks"]], places) for key in both}))
        yield pa.record_batch([batch.column("host"), pa.array(keys, pa.list_(pa.int64()))], ["host", "keys"])


def _small(df: DataFrame, hosts: int) -> DataFrame:
    return F.broadcast(df) if hosts <= BROADCAST_HOSTS else df


def learn_templates(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> tuple[DataFrame, int]:
    """``(host, usual, constant)`` from all pages of each host, and the number of
    hosts: the most frequent tree, and the keys of constant text."""
    rows = pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html")).where("host is not null and html is not null")
    outlines = rows.mapInArrow(_outline, _OUTLINE).where("size(blocks) > 0")
    outlines = outlines.groupBy("host", "says").agg(F.min(F.struct("labels", "parents", "blocks")).alias("page")).select("host", "page.*").checkpoint()
    trees = outlines.groupBy("host", F.struct("labels", "parents").alias("usual")).agg(F.count("*").alias("same"))
    sizes = trees.groupBy("host").agg(F.max_by("usual", F.struct("same", "usual")).alias("usual"), F.sum("same").alias("pages")).where(f"pages >= {LEAST_PAGES}").checkpoint()
    hosts = sizes.count()
    placed = outlines.join(_small(sizes, hosts), "host").mapInArrow(_place_text, "host string, keys array<long>")
    counts = placed.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("same")).where(F.col("same") >= LEAST_PAGES)
    constant = counts.join(_small(sizes, hosts), "host").where(F.col("same") >= CONSTANT_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.first("usual").alias("usual"), F.collect_list("key").alias("constant")).checkpoint(), hosts


def main_text(html: str, constant: Container[int] = (), usual: Tree | None = None) -> str:
    """The main text of one page, given its host's usual tree and template."""
    return _main_blocks(Page(html), constant, usual)


def _extract(html: int, template: int, schema: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                pages, templates = part.column(html).to_pylist(), part.column(template).to_pylist()
                texts = [main_text(page or "", frozenset(known["constant"]), Tree(**known["usual"])) if known else main_text(page or "") for page, known in zip(pages, templates, strict=True)]
                rest = [x for j, x in enumerate(part.columns) if j != template]
                yield pa.record_batch([*rest, pa.array(texts, pa.string())], schema)

    return run


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Every page with its main text in ``text``, which takes the place of a
    column of that name."""
    pages = pages.drop("text")
    templates, hosts = learn_templates(pages, url_column, html_column)
    host, template = unused_name(pages, "host"), unused_name(pages, "template")
    templates = templates.select(F.col("host").alias(host), F.struct("usual", "constant").alias(template))
    joined = pages.join(_small(templates, hosts), host_of(pages[url_column]) == templates[host], "left").drop(host)
    schema = T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())])
    return joined.mapInArrow(_extract(pages.columns.index(html_column), len(pages.columns), schema.names), schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
