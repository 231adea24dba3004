"""Clean documents line by line, then drop those that lose too much.

Each line of a text is judged alone: lines whose words mostly carry symbols or
stacked marks, navigation lines (short entries between bars) and boilerplate
lines fail and are removed. A document is kept if enough of its words are in
lines that passed. All work is done by built-in column functions.

What holds in odd cases: a null or empty text has no words and fails the length
rule; every row gets its own result, also where ids are null or repeated; blank
lines neither fail nor count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.tables import read_documents

SYMBOLS = "#*$%&|<>"
#: The largest share of a line's words that may carry symbols or stacked marks.
MARKED_SHARE = 0.3
#: A line with this many bars is a menu if at least every fifth word is one.
MENU_BARS = 3
BOILERPLATE = (
    "accept (all )?cookies|we use cookies|privacy policy|terms of (use|service)|all rights reserved"
    "|subscribe to our newsletter|click here to|enable javascript|share (this )?on (facebook|twitter)|powered by wordpress"
)
#: A line is boilerplate if such phrases make up at least this share of its words;
#: prose may mention them.
PHRASE_SHARE = 0.2
#: A document is dropped when lines with over this share of its words fail.
LOST_SHARE = 0.5
LEAST_WORDS = 50
REPEATED_PERCENT = 50

_SPACE = " \t\n\x0b\f\r"
_SPACES = "[ \\x09-\\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES), "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside windows that stand in the text twice or more. Sorting brings
    equal windows together; their places then tell how many words they cover."""

    def places(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - window)
        hashes = F.transform(at, lambda i: F.struct(F.xxhash64(*(F.get(w, i + j) for j in range(window))).alias("hash"), i.alias("at")))
        return F.when(F.size(w) > window, _let(F.sort_array(hashes), equal)).otherwise(F.array().cast("array<int>"))

    def equal(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def cover(p: Column) -> Column:
        return _sum(F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window)))))

    return _let(_let(words, places), cover)


def line_fails(line: Column) -> Column:
    """Whether a line is symbols, a menu or boilerplate rather than prose."""
    words = F.regexp_count(line, F.lit("[^ \\x09-\\x0D]+"))
    marked = F.regexp_count(line, F.lit("[#*$%&<>~^=_{}]{2,}|[!?]{2,}"))
    bars = _count(line, "|")
    phrases = F.array_join(F.regexp_extract_all(F.lower(line), F.lit(f"({BOILERPLATE})"), F.lit(0)), " ")
    boilerplate = F.lower(line).rlike(BOILERPLATE) & (F.regexp_count(phrases, F.lit("[^ \\x09-\\x0D]+")) >= words * PHRASE_SHARE)
    return (marked > words * MARKED_SHARE) | ((bars >= MENU_BARS) & (bars * 5 >= words)) | boilerplate


def judge_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every document with what the rules found: its counts, the text of the
    lines that passed (``clean_text``), and whether it is ``kept``. Columns of
    these names are replaced."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.split(text, "\n")
    full = F.filter(lines, lambda x: F.length(F.translate(x, _SPACE, "")) > 0)
    clean = F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n")
    counts = docs.withColumns({
        "n_words": F.regexp_count(text, F.lit("[^ \\x09-\\x0D]+")).cast("long"),
        "word_chars": F.length(F.translate(text, _SPACE, "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": _let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(_words(text), 3),
        "clean_text": clean,
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    left = F.regexp_count("clean_text", F.lit("[^ \\x09-\\x0D]+"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (left >= F.col("n_words") * (1 - LOST_SHARE)))


def cleaned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the counts behind the rules and whether it is kept."""
    judged = judge_lines(read_documents(spark, tables).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
