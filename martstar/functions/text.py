"""Text rules: space trimming, gender codes, case-insensitive labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only U+0020 is trimmed; tabs, CR, LF and other white space are data.
_SPACE = " "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(_SPACE))


def rtrim_spaces(c: str | Column) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.rtrim(_col(c), F.lit(_SPACE))


def decode_gender(c: str | Column) -> Column:
    """'M' / 'F' codes (any case, padded) become 'Male' / 'Female'; all else 'n/a'."""
    code = F.lower(trim_spaces(c))
    return (
        F.when(code == "m", F.lit("Male"))
        .when(code == "f", F.lit("Female"))
        .otherwise(F.lit("n/a"))
    )


def label_key(c: str | Column) -> Column:
    """Grouping form of a free-text label: trimmed and lower-cased, NULL kept."""
    return F.lower(trim_spaces(c))


def status_is(c: str | Column, status: str) -> Column:
    """True when an order status equals ``status`` after trimming, ignoring case.

    NULL statuses compare as false, never NULL, so the result can be counted.
    """
    return F.coalesce(label_key(c) == F.lit(status.lower()), F.lit(False))
