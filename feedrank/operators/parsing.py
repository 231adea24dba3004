"""Parsing raw text lines into typed rows with a regular expression.

A line parses when the *whole* line, untrimmed, matches the pattern (Java
regex syntax, as Spark evaluates it) and every capture group converts to its
field's type. Lines that do not parse are kept apart with their text so they
can be quarantined instead of silently lost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw rating export: user::item::rating, e.g. 6421::100227::4.5.
RATING_LINE_PATTERN = r"(\d+)::(\d+)::(\d*.\d+)"
RATING_LINE_FIELDS = (("user_id", "int"), ("item_id", "int"), ("rating", "double"))


def _whole_line(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


Fields = Sequence[tuple[str, str]] | T.StructType | str


def field_list(fields: Fields) -> list[tuple[str, str]]:
    """``(name, type)`` pairs from pairs, a ``StructType`` or a DDL string."""
    if isinstance(fields, str):
        fields = T.StructType.fromDDL(fields)
    if isinstance(fields, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in fields.fields]
    return [(n, t) for n, t in fields]


def parse_with_status(
    lines: DataFrame,
    pattern: str,
    fields: Fields,
    value_col: str = "value",
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Lines with their typed fields and a ``parsed`` flag.

    Each field is capture group ``i + 1`` converted with ``try_cast``, or
    with ``converters[name]`` (a ``Column -> Column`` function that returns
    null for text it cannot convert), so a value that does not fit its type
    becomes null and the line fails.
    """
    full = _whole_line(pattern)
    value = F.col(value_col)
    converters = converters or {}
    typed = []
    for i, (name, t) in enumerate(field_list(fields)):
        group = F.regexp_extract(value, full, i + 1)
        typed.append((converters[name](group) if name in converters else group.try_cast(t)).alias(name))
    ok = value.rlike(full)
    for c in typed:
        ok = ok & c.isNotNull()
    return lines.select(value.alias(value_col), *typed, F.coalesce(ok, F.lit(False)).alias("parsed"))


def parse_lines(
    lines: DataFrame,
    pattern: str,
    fields: Fields,
    value_col: str = "value",
    on_error: str = "drop",
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Typed rows for the lines that parse; others are dropped.

    With ``on_error="fail"`` a line that matches somewhere but does not parse
    as a whole makes the job fail instead.
    """
    parsed = parse_with_status(lines, pattern, fields, value_col, converters)
    names = [n for n, _ in field_list(fields)]
    if on_error == "fail":
        bad = F.col(value_col).rlike(pattern) & ~F.col("parsed")
        parsed = parsed.withColumn(
            "parsed",
            F.when(bad, F.raise_error(F.concat(F.lit("unparsable line: "), F.col(value_col))))
            .otherwise(F.col("parsed")),
        )
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return parsed.filter("parsed").select(*names)


def unparsed_lines(
    lines: DataFrame,
    pattern: str,
    fields: Fields,
    value_col: str = "value",
) -> DataFrame:
    """The lines that do not parse, with their exact text."""
    return parse_with_status(lines, pattern, fields, value_col).filter(~F.col("parsed")).select(value_col)


def parse_rating_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``user::item::rating`` lines as ``user_id int, item_id int, rating double``;
    repeated lines stay repeated."""
    return parse_lines(lines, RATING_LINE_PATTERN, RATING_LINE_FIELDS, value_col)


def rejected_rating_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Distinct unparsable rating lines with their number of occurrences."""
    return (
        unparsed_lines(lines, RATING_LINE_PATTERN, RATING_LINE_FIELDS, value_col)
        .groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
