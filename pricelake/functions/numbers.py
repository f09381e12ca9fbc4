"""Number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number, optionally signed and with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Magnitudes beyond which a double has no cent left to round.
_ROUNDING_LIMIT = 1e15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_number(text: str | Column) -> Column:
    """Read text as a decimal number after trimming white space, else null.

    ``'5'`` and ``'5.0'`` give 5, ``' 4'`` gives 4; the empty string, words,
    ``NaN`` and null give null.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def round_half_up(value: str | Column, decimals: int) -> Column:
    """Round half up to ``decimals`` places: ``floor(x * 10^d + 0.5) / 10^d``.

    NaN, infinities and magnitudes past 1e15 pass through unchanged.
    """
    x = _col(value).cast("double")
    scale = float(10 ** decimals)
    return F.when(F.abs(x) < _ROUNDING_LIMIT,
                  F.floor(x * scale + 0.5).cast("double") / scale).otherwise(x)


def round_cents(value: str | Column) -> Column:
    """Round money half up to cents."""
    return round_half_up(value, 2)


def number_text(value: str | Column) -> Column:
    """Shortest decimal text of a double, always with a decimal point."""
    return _col(value).cast("double").cast("string")
