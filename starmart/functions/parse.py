"""Column expressions that turn raw text and raw numbers into typed values.

Every parser here is total: input that does not parse gives NULL instead of an
error, with the same result whether or not ``spark.sql.ansi.enabled`` is set.
One bad record therefore never fails a job. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and ASCII digits, surrounded by optional spaces.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# The same with an optional exponent, as doubles print.
NUMBER_TEXT = DECIMAL_TEXT.replace(r" *\z", r"([eE][+-]?[0-9]+)? *\z")
# Eight digits, as in a packed MMddyyyy or yyyyMMdd date.
EIGHT_DIGITS = r"^[0-9]{8}\z"

_FIRST_DATE = _dt.date(1, 1, 1)
_LAST_DATE = _dt.date(9999, 12, 31)


def col_of(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: Column | str, type_name: str = "int") -> Column:
    """Integer text to an integral type; NULL for anything else or out of range."""
    c = col_of(c)
    return F.when(c.rlike(INT_TEXT), F.trim(c).try_cast(type_name))


def parse_decimal_text(c: Column | str) -> Column:
    """Decimal text (no exponent, no NaN or infinity) to double; NULL otherwise."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_number_text(c: Column | str) -> Column:
    """Number text with an optional exponent to double; NULL otherwise."""
    c = col_of(c)
    return F.when(c.rlike(NUMBER_TEXT), F.trim(c).try_cast("double"))


def decimal_text_to_int(c: Column | str) -> Column:
    """Decimal text truncated to int, so ``1.0`` gives 1 and ``9.5`` gives 9."""
    return parse_decimal_text(c).try_cast("int")


def truncate_to(c: Column | str, type_name: str) -> Column:
    """A double truncated toward zero; NaN, infinity and out-of-range give NULL."""
    return col_of(c).try_cast(type_name)


def whole_to_int(c: Column | str) -> Column:
    """A double that is a whole number as int; a fraction, NaN or overflow gives NULL."""
    c = col_of(c)
    return F.when((c % 1) == 0, c.try_cast("int"))


def is_whole(c: Column | str) -> Column:
    """True when a double is a whole, finite number (NULL stays NULL)."""
    c = col_of(c)
    return F.coalesce((c % 1) == 0, F.lit(False)) & ~F.isnan(c)


def to_epoch_days_range(epoch: _dt.date) -> tuple[int, int]:
    """Day offsets from ``epoch`` that give a date between 0001-01-01 and 9999-12-31."""
    return (_FIRST_DATE - epoch).days, (_LAST_DATE - epoch).days


def days_after(epoch: _dt.date, days: Column | str) -> Column:
    """``epoch`` plus ``trunc(days)`` days; NULL, NaN or an out-of-range offset gives NULL."""
    lo, hi = to_epoch_days_range(epoch)
    n = col_of(days).try_cast("int")
    return F.when(n.between(lo, hi), F.date_add(F.lit(epoch), n))


def parse_packed_date(c: Column | str, pattern: str) -> Column:
    """Exactly eight digits read with ``pattern`` (``MMddyyyy`` or ``yyyyMMdd``).

    Anything else, including an impossible calendar date, gives NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, pattern))


def double_text(c: Column | str) -> Column:
    """A double as text in shortest round-trip form with a decimal digit.

    Whole values print as digits plus ``.0`` (``55000000001.0`` rather than Java's
    ``5.5000000001E10``), so keys made of doubles read the same as in other tools.
    """
    c = col_of(c)
    whole = ((c % 1) == 0) & (F.abs(c) < F.lit(1e16))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(whole, F.concat(c.try_cast("bigint").cast("string"), F.lit(".0")))
        .otherwise(c.cast("string"))
    )


def value_text(c: Column | str, data_type: str) -> Column:
    """Any atomic value as text; doubles as in :func:`double_text`."""
    if data_type in ("double", "float"):
        return double_text(col_of(c).cast("double"))
    return col_of(c).cast("string")


def row_json(*cols: Column | str) -> Column:
    """The given columns as a JSON object; NULL fields are left out."""
    return F.to_json(F.struct(*[col_of(c) for c in cols]))
