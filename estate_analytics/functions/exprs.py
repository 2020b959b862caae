"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den; NULL when either side is NULL or den is zero (never an error)."""
    return F.try_divide(col(num), col(den))


def ppm(cost: ColumnLike = "cost", square: ColumnLike = "square") -> Column:
    """Price per square metre: cost / square, NULL for NULL operands or a zero area."""
    return ratio(cost, square)


def round_half_up(c: ColumnLike, digits: int = 0) -> Column:
    """Round half away from zero on the decimal value rather than on the binary double.

    The double is first taken to 10 decimal places, so 1.005 rounds to 1.01 as
    it would on paper; the result is a double again.
    """
    return F.round(col(c).cast("decimal(38,10)"), digits).cast("double")


def _forward_months(start: Column, end: Column) -> Column:
    whole = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return whole - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)


def whole_months(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed whole calendar months from ``start`` to ``end``.

    For end >= start: 12·Δyear + Δmonth, less one when end's day of month is
    before start's.  For end < start: minus the months from end to start.
    NULL when either date is NULL.
    """
    s, e = col(start), col(end)
    return F.when(e >= s, _forward_months(s, e)).otherwise(-_forward_months(e, s)).cast("int")


def leftover_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Days beyond the whole months from start to end (end >= start).

    day(end) − day(start), plus the length of start's month when negative.
    """
    s, e = col(start), col(end)
    diff = F.dayofmonth(e) - F.dayofmonth(s)
    return F.when(diff < 0, diff + F.dayofmonth(F.last_day(s))).otherwise(diff)


def seconds_of_day(ts: ColumnLike) -> Column:
    """Whole seconds since midnight of a timestamp; the fraction is dropped."""
    t = col(ts)
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("long")


def join_names(*parts: ColumnLike, sep: str = " ") -> Column:
    """Join name parts with ``sep``, skipping NULL parts together with their separator."""
    return F.concat_ws(sep, *[col(p) for p in parts])


def join_text(*parts: ColumnLike) -> Column:
    """Concatenate text, treating NULL parts as empty text (the separators are literals)."""
    return F.concat_ws("", *[col(p) for p in parts])


def struct_complete(struct_col: ColumnLike, fields: list[str]) -> Column:
    """TRUE when the struct itself and every one of its fields is non-NULL."""
    s = col(struct_col)
    cond = s.isNotNull()
    for f in fields:
        cond = cond & s[f].isNotNull()
    return cond


def in_years(date_col: ColumnLike, *years: int) -> Column:
    """``year(date_col) IN years`` written as date ranges, so Parquet can skip row groups."""
    c = col(date_col)
    cond = F.lit(False)
    for y in sorted(set(years)):
        cond = cond | ((c >= F.lit(dt.date(y, 1, 1))) & (c < F.lit(dt.date(y + 1, 1, 1))))
    return cond


def date_lit(value: str) -> Column:
    return F.to_date(F.lit(value))


def timestamp_lit(value: str) -> Column:
    return F.to_timestamp_ntz(F.lit(value))
