"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salelens.schemas import ENGAGEMENT_ACTIONS, SALE_DAY

# Days in each month, January to December; February allows the 29th because
# the MMdd days carry no year.
MONTH_LENGTHS = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

# Largest value of a signed 64-bit integer, as text.
MAX_LONG_TEXT = "9223372036854775807"


def is_engagement(day: str = SALE_DAY, actions: Iterable[int] = ENGAGEMENT_ACTIONS) -> Column:
    """Rows of ``day`` whose action is one of ``actions``; a null action never matches."""
    return (F.col("time_stamp") == F.lit(day)) & F.col("action_type").isin(list(actions))


def is_action(action: int, day: str | None = None) -> Column:
    """Rows with one action type, optionally on one day."""
    cond = F.col("action_type") == F.lit(action)
    if day is not None:
        cond = cond & (F.col("time_stamp") == F.lit(day))
    return cond


def split_fields(line: Column | str) -> Column:
    """Split a line at every comma, keeping empty fields (also trailing ones)."""
    return F.split(_col(line), ",", -1)


def split_fields_dropping_trailing_empty(line: Column | str) -> Column:
    """Split at commas and drop trailing empty fields, as Java's ``String.split`` does.

    ``7,3,`` gives two fields and ``5,,1`` three.  ``\\z`` anchors at the very
    end: Java's ``$`` would also match before a final ``\\r``.
    """
    return F.split(F.regexp_replace(_col(line), r",+\z", ""), ",", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field of a split line, or null if the line is shorter."""
    return F.get(fields, position - 1)


def full_match(value: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (``rlike`` alone is unanchored).

    The end anchor is ``\\z``, so a trailing ``\\r`` or newline never matches.
    """
    return _col(value).rlike(f"^(?:{pattern})\\z")


def is_long_text(value: Column | str) -> Column:
    """Non-empty ASCII digits that fit a signed 64-bit integer."""
    v = _col(value)
    digits = F.regexp_replace(v, "^0+(?=.)", "")
    return F.coalesce(
        v.rlike(r"^[0-9]+\z")
        & (F.length(digits) <= 19)
        & (F.lpad(digits, 19, "0") <= F.lit(MAX_LONG_TEXT)),
        F.lit(False),
    )


def is_real_mmdd(value: Column | str) -> Column:
    """Four digits ``MMdd`` naming a real calendar day (February up to the 29th)."""
    v = _col(value)
    month = F.substring(v, 1, 2).try_cast("int")
    day = F.substring(v, 3, 2).try_cast("int")
    lengths = F.array(*[F.lit(n) for n in MONTH_LENGTHS])
    return F.coalesce(
        v.rlike(r"^[0-9]{4}\z")
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.get(lengths, F.when(month.between(1, 12), month - 1).otherwise(F.lit(0)))),
        F.lit(False),
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def format_line(*parts: Column | str) -> Column:
    """Concatenate literal labels and column values into one report line.

    Plain Python strings are labels; Columns are cast to text, so doubles print
    in Java's ``Double.toString`` form (``5.0E-4``).
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat(*cols)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
