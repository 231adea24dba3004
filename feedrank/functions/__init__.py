"""Column expressions shared by the operators. Everything here is a built-in
Spark expression, so it stays inside whole-stage code generation."""

from feedrank.functions.ids import ID_PATTERN, has_visible_char, to_id
from feedrank.functions.vectors import dot, dot_or_zero, is_scorable, is_usable, vector_length

__all__ = [
    "ID_PATTERN",
    "has_visible_char",
    "to_id",
    "dot",
    "dot_or_zero",
    "is_scorable",
    "is_usable",
    "vector_length",
]
