"""Ids in half the bytes while tables are joined.

The extracts' ids are mostly 32 hexadecimal digits, which hold 16 bytes and don't
compress as text. A join moves little else, so gold is built and checked with ids as
binary values. Any other text is kept whole behind a prefix, which makes it longer
than 16 bytes: two ids are equal exactly when their short forms are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")
_PREFIX = bytes(17)


def short_id(text: str | Column) -> Column:
    """An id as 16 bytes where it is 32 lower-case hexadecimal digits, else its text behind a prefix."""
    c = F.col(text) if isinstance(text, str) else text
    is_hex = (F.length(c) == 32) & F.coalesce(F.lower(F.hex(F.unhex(c))) == c, F.lit(False))
    return F.when(is_hex, F.unhex(c)).otherwise(F.concat(F.lit(_PREFIX), c.cast("binary")))


def full_id(short: str | Column) -> Column:
    """The text that :func:`short_id` was made from."""
    c = F.col(short) if isinstance(short, str) else short
    return F.when(F.length(c) == 16, F.lower(F.hex(c))).otherwise(F.substring(c, len(_PREFIX) + 1, 2**31 - 1).cast("string"))


def _convert(df: DataFrame, kind: type[T.DataType], form) -> DataFrame:
    ids = {f.name for f in df.schema if f.name in ID_COLUMNS and isinstance(f.dataType, kind)}
    return df.select(*(form(c).alias(c) if c in ids else c for c in df.columns)) if ids else df


def with_short_ids(df: DataFrame) -> DataFrame:
    """The table with its id columns in their short form."""
    return _convert(df, T.StringType, short_id)


def with_full_ids(df: DataFrame) -> DataFrame:
    """The table with its id columns as text again."""
    return _convert(df, T.BinaryType, full_id)
