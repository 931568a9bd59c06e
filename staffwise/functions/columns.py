"""Column expressions shared by the reports.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first, as Spark's dayofweek numbers them (1 to 7).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Full English month names, January first (month 1 to 12).
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# A raw date must look like YYYY-MM-DD, optionally padded with spaces.
STRICT_DATE_PATTERN = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(last: Column | str = "last_name", first: Column | str = "first_name") -> Column:
    """``last, first`` exactly as stored; NULL when either part is NULL."""
    return F.concat(_col(last), F.lit(", "), _col(first))


def fold(c: Column | str) -> Column:
    """Text for comparing and grouping names: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for empty or all-space text; NULL input gives NULL (NULL is not blank)."""
    return F.trim(_col(c)) == F.lit("")


def contains_text(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test; NULL never matches."""
    return F.lower(_col(c)).contains(text.lower())


def starts_with_text(c: Column | str, prefix: str) -> Column:
    return F.lower(_col(c)).startswith(prefix.lower())


def ends_with_text(c: Column | str, suffix: str) -> Column:
    return F.lower(_col(c)).endswith(suffix.lower())


def weekday_number(name: str) -> int:
    """Spark's ``dayofweek`` number (Sunday = 1) of a full English weekday name."""
    lowered = [d.lower() for d in WEEKDAY_NAMES]
    try:
        return lowered.index(name.strip().lower()) + 1
    except ValueError as exc:
        raise ValueError(f"not an English weekday name: {name!r}") from exc


def month_number(name: str) -> int:
    lowered = [m.lower() for m in MONTH_NAMES]
    try:
        return lowered.index(name.strip().lower()) + 1
    except ValueError as exc:
        raise ValueError(f"not an English month name: {name!r}") from exc


def month_name(d: Column | str) -> Column:
    """Full English month name of a date (Spark formats dates in the US locale).

    Not an ``element_at`` lookup into a list of names: on Spark 4.1 a NULL
    index returns the list's last element instead of NULL.
    """
    return F.date_format(_col(d), "MMMM")


def parse_strict_date(c: Column | str) -> Column:
    """A raw ``YYYY-MM-DD`` text as a date; any other text (zero dates,
    impossible days, other separators, blanks) becomes NULL."""
    text = _col(c)
    return F.when(
        text.rlike(STRICT_DATE_PATTERN), F.try_to_date(F.trim(text), "yyyy-MM-dd")
    )


def completed_months(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end``, truncated toward zero.

    Counted from year, month and day, so no time zone can shift a date.
    """
    first, last = _col(start), _col(end)
    months = 12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)
    days = F.day(last) - F.day(first)
    unfinished = F.when((months > 0) & (days < 0), 1).when((months < 0) & (days > 0), -1).otherwise(0)
    return (months - unfinished).cast("bigint")


def wide_sum(amount: str) -> Column:
    """Exact sum of a money column, with room for 10^26; NULL without values."""
    return F.sum(F.col(amount).cast("decimal(18,2)"))


def decimal_lit(value) -> Column:
    """An exact decimal literal; a Python float would turn arithmetic into double."""
    return F.lit(Decimal(str(value)))


def rounded_ratio(num: str, den: str, scale: int = 2, precision: int = 12) -> Column:
    """``num / den`` rounded to ``scale`` places, halves away from zero, computed
    exactly with integral division (no intermediate rounding).

    ``num`` and ``den`` are SQL expressions over decimals or integers; the result
    is NULL when either is NULL or ``den`` is zero.
    """
    factor = 10**scale
    n = f"({num})"
    d = f"({den})"
    units = f"((2 * abs({n}) * {factor} + {d}) div (2 * {d}))"
    signed = f"CASE WHEN {n} < 0 THEN -{units} ELSE {units} END"
    body = (
        f"CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(38,0)) / {factor} AS DECIMAL({precision},{scale})) END"
    )
    return F.expr(body)
