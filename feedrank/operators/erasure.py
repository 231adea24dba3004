"""Telling which rows belong to users who asked to be forgotten.

Raw logs name users in free text. Ratings only count clean ids, but an erasure must also
find ids that are padded, follow other words, or are written in other digits.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@cache
def other_digits() -> tuple[str, str]:
    """The decimal digits of all scripts but ASCII, and the ASCII digit of each."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isdecimal()]
    return "".join(digits), "".join(str(int(c)) for c in digits)


def named_user(text: Column) -> Column:
    """The user that the last word of a text names, or null: a whole number in the
    digits of any script, with or without a sign and leading zeros."""
    spaced = F.rtrim(F.regexp_replace(text, r"\p{IsWhite_Space}", " "))
    word = F.translate(F.substring_index(spaced, " ", -1), *other_digits())
    return F.when(word.rlike(r"\A[+-]?[0-9]+\z"), word.try_cast("bigint"))


def user_before_colons(line: Column) -> Column:
    """The user of a line ``user::item::rating``; null without ``::``."""
    return F.when(line.contains("::"), named_user(F.substring_index(line, "::", 1)))


def without_users(rows: DataFrame, user: Column, erased: DataFrame) -> DataFrame:
    """``rows`` but for those whose ``user`` is in ``erased`` (``user_id``). Rows without
    a readable user stay."""
    listed = erased.select(F.col("user_id").cast("long").alias("_erased")).distinct()
    return rows.join(listed, user == F.col("_erased"), "left_anti")
