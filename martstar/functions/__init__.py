"""Column expressions shared by all jobs.

Each helper returns a Spark ``Column`` built from built-in functions only, so
every rule stays inside whole-stage code generation.
"""

from martstar.functions.text import (
    decode_gender,
    label_key,
    status_is,
    trim_spaces,
    rtrim_spaces,
)
from martstar.functions.dates import (
    date_key,
    date_key_to_date,
    date_key_year_month,
    days_between,
    hours_between,
    year_month,
)
from martstar.functions.numbers import (
    ratio,
    round_half_away,
)

__all__ = [
    "decode_gender",
    "label_key",
    "status_is",
    "trim_spaces",
    "rtrim_spaces",
    "date_key",
    "date_key_to_date",
    "date_key_year_month",
    "days_between",
    "hours_between",
    "year_month",
    "ratio",
    "round_half_away",
]
