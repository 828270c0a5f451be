"""Date rules: integer date keys, month labels and boundary-counting durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp's calendar day; NULL stays NULL.

    Computed arithmetically, so role-playing date keys need no calendar lookup.
    """
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_to_date(c: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(c)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_month(c: str | Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(F.to_date(_col(c)), "yyyy-MM")


def date_key_year_month(c: str | Column) -> Column:
    """``yyyy-MM`` of a ``yyyyMMdd`` integer key, without a calendar join."""
    k = _col(c)
    return F.format_string("%04d-%02d", F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when end precedes start)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed: 23:59 to 00:01 on the next day is 1 hour."""
    return days_between(start, end) * 24 + F.hour(_col(end)) - F.hour(_col(start))
