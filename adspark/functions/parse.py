"""Text-to-number parsing with the log's rule: anything unreadable is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional sign, digits only (no spaces, no decimal point).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Finite decimals: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MAX_DOUBLE = 1.7976931348623157e308


def text(col: str | Column) -> Column:
    """A string column with null read as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def parse_int(col: str | Column) -> Column:
    """An int, or 0 when the text is not a whole number in int range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.when(c.rlike(INT_PATTERN), c.try_cast("int")), F.lit(0))


def parse_double(col: str | Column, numeric: str = "decimal") -> Column:
    """A double, or 0 when unreadable.

    ``numeric='decimal'`` accepts finite decimal and exponent forms.
    ``numeric='integer_only'`` accepts only whole numbers, so ``7.9`` and even
    ``6228.0`` read as 0, for comparing with logs typed by a whole-number reader.
    """
    c = F.col(col) if isinstance(col, str) else col
    if numeric == "integer_only":
        return parse_int(c).cast("double")
    if numeric != "decimal":
        raise ValueError(f"unknown numeric mode {numeric!r}")
    value = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.coalesce(F.when(F.abs(value) <= F.lit(MAX_DOUBLE), value), F.lit(0.0))
