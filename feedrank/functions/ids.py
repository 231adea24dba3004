"""Parsing of the textual ids found in visit logs.

An id is ASCII digits with an optional leading sign and nothing else (no
padding, no other digit scripts) that fits a 32-bit signed integer; leading
zeros do not matter. Anything else is not an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match: optional sign, then ASCII digits only.
ID_PATTERN = r"\A[+-]?[0-9]+\z"

# A value is blank when it holds no character above U+0020.
VISIBLE_CHAR = r"[^\x00-\x20]"


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds a character above U+0020; false for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(VISIBLE_CHAR), F.lit(False))



def to_id(c: Column | str) -> Column:
    """The text as an int id, or null when it is not an id.

    The regex guard keeps ``try_cast`` from accepting padded or decimal text;
    ``try_cast`` then turns out-of-range values into null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ID_PATTERN), c.try_cast("int"))
