"""Figures of a known good run, kept in storage to judge later runs by.

A run's figures are the row counts of its bronze, silver and gold tables and a
few totals of gold. They are saved once, when a run has been looked over, and
stay as they are however often later runs are compared with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.plans.model import Warehouse
from martstar.sources.publish import LayerStore
from martstar.sources.tables import GOLD_TABLES, RAW_TABLES

FIGURES = "figures"
MONEY = "decimal(22,2)"
TOTALS = {
    "fact_sales": {"price": "sum(price)", "freight_value": "sum(freight_value)"},
    "fact_payments": {"payment_value": "sum(payment_value)"},
    "dim_order": {"unknown_band_orders": "count_if(delivery_days_band = 'Unknown')"},
}


def run_figures(w: Warehouse) -> DataFrame:
    """(layer, figure, value): row counts of all tables of a run by table name, and gold's totals. One pass per table."""
    tables = {("bronze", t): w.raw[t] for t in RAW_TABLES} | {("silver", t): w.silver[t] for t in RAW_TABLES} | {("gold", t): w.table(t) for t in GOLD_TABLES}
    parts = []
    for (layer, table), df in tables.items():
        figures = {table: "count(*)"} | (TOTALS.get(table, {}) if layer == "gold" else {})
        values = df.agg(*(F.coalesce(F.expr(v), F.lit(0)).cast(MONEY).alias(f) for f, v in figures.items()))
        parts.append(values.unpivot([], list(figures), "figure", "value").select(F.lit(layer).alias("layer"), "figure", "value"))
    return reduce(DataFrame.union, parts)


def save_baseline(figures: DataFrame, store: LayerStore) -> str:
    """Make a run's figures the known ones; earlier baselines stay in storage."""
    run = store.begin_run()
    store.write_table(run, FIGURES, figures.coalesce(1))
    store.publish(run, [FIGURES])
    return run


def compare_with_baseline(figures: DataFrame, store: LayerStore, tolerance: str = "0.01") -> DataFrame:
    """Every figure beside the saved one, PASS where they differ by at most ``tolerance``.

    A figure that only one side has counts as 0 on the other. Raises
    ``ValueError`` when no baseline has been saved.
    """
    saved = store.read_current([FIGURES])
    if saved is None:
        raise ValueError(f"no baseline under {store.root}")
    known = saved[FIGURES].select("layer", "figure", F.col("value").alias("baseline"))
    both = known.join(figures.withColumnRenamed("value", "current"), ["layer", "figure"], "full")
    both = both.withColumns({c: F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("baseline", "current")})
    difference = F.col("current") - F.col("baseline")
    status = F.when(F.abs(difference) <= F.lit(tolerance).cast(MONEY), "PASS").otherwise("FAIL")
    return both.select("layer", "figure", "baseline", "current", difference.cast(MONEY).alias("difference"), status.alias("status"))
