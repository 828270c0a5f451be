"""Refresh pipelines: bronze to silver to gold, gated and published atomically.

Each layer is written to a fresh run folder of its :class:`LayerStore` and
read back from there, which cuts lineage between stages and lets every check
run on written files. A layer becomes current only through
:meth:`LayerStore.publish`, after its gate passes; a failed or stopped run
leaves the previous publication in place. Rerunning with the same run id
resumes: tables already complete in that run are reused, not recomputed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.functions.ids import with_full_ids, with_short_ids
from martstar.operators import validation as V
from martstar.operators.cleaning import clean_all
from martstar.operators.contracts import silver_constraint_report, with_reasons
from martstar.operators.keys import keeping_rows
from martstar.plans.model import Warehouse
from martstar.sources.csv_landing import land_bronze
from martstar.sources.publish import LayerStore, count_rows
from martstar.sources.tables import GOLD_TABLES, RAW_TABLES

DIMENSIONS = ("dim_customer", "dim_geolocation", "dim_product", "dim_seller", "dim_date", "dim_order")
FACTS = ("fact_orders", "fact_payments", "fact_sales", "fact_reviews")

# What the facts are built with, of the tables written before them.
LOOKUP_COLUMNS = {
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_seller": ("seller_key", "seller_id"),
    "dim_date": ("full_date",),
    "dim_order": ("order_key", "order_id", "order_purchase_date_key"),
    "fact_orders": ("order_key", "order_id", "customer_key", "order_purchase_date_key"),
}


def _store(spark: SparkSession, root: str | LayerStore) -> LayerStore:
    """A layer named by its folder, or a store that has served refreshes before and can free their runs."""
    return root if isinstance(root, LayerStore) else LayerStore(spark, root)


# ---- silver -------------------------------------------------------------------
@dataclass
class SilverResult:
    run_id: str
    tables: dict[str, DataFrame]
    report: DataFrame
    published: bool


def silver_refresh(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    silver_root: str | LayerStore,
    load_ts: _dt.datetime | None = None,
    run_id: str | None = None,
    discard_failed: bool = False,
) -> SilverResult:
    """Clean, stage, check every silver constraint and publish only if clean.

    The 28-row constraint report is computed on the staged (written)
    tables; its handful of rows is the only thing brought to the driver.
    With ``discard_failed`` a run that breaks a constraint leaves no files, and
    the result has no tables; otherwise its staged tables can be looked into.
    """
    store = _store(spark, silver_root)
    run = run_id or store.begin_run()
    cleaned = clean_all(bronze, load_ts)
    staged = store.write_tables(run, [(t, (lambda t=t: cleaned[t])) for t in RAW_TABLES if t in cleaned])
    report = silver_constraint_report(staged)
    rows = report.collect()
    clean = all(r["violations"] == 0 for r in rows)
    if clean:
        store.publish(run, list(staged))
    elif discard_failed and not run_id:
        store.discard(run)
        staged = {}
    report_df = spark.createDataFrame(rows, report.schema)
    return SilverResult(run, staged, report_df, clean)


def quarantine_refresh(spark: SparkSession, bronze: dict[str, DataFrame], silver_root: str | LayerStore, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Clean, and publish silver without the rows that break a rule; those go to quarantine tables with their reasons.

    A row is judged by its own values; exact repeats count once. Every cleaned
    row ends in either ``<table>`` or ``quarantine_<table>``, which also has
    ``row_key`` and ``reasons``, and all tables are published together. Rows that
    share a key but differ stay in silver. Returns (table_name, row_key,
    reasons) of all quarantined rows.
    """
    store = _store(spark, silver_root)
    run = store.begin_run()
    judged = {t: with_reasons(t, df) for t, df in clean_all(bronze, load_ts).items()}
    # The filter reaches the scan, so that each row is shuffled for one of the two tables only.
    builders = [(t, (lambda df=df: df.where("reasons = ''").drop("row_key", "reasons").distinct())) for t, df in judged.items()]
    builders += [(f"quarantine_{t}", (lambda df=df: df.where("reasons <> ''").distinct())) for t, df in judged.items()]
    written = store.write_tables(run, builders)
    store.publish(run, list(written))
    parts = [written[f"quarantine_{t}"].select(F.lit(t).alias("table_name"), "row_key", "reasons") for t in judged]
    return reduce(DataFrame.unionByName, parts)


# ---- gold ---------------------------------------------------------------------
def build_gold(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    store: LayerStore,
    run_id: str,
    on_written: Callable[[str], None] | None = None,
    columns: dict[str, Iterable[str]] | None = None,
) -> dict[str, DataFrame]:
    """Write the ten gold tables of a run (without publishing).

    Dimensions are written first; the facts then resolve their keys from
    the written dimensions, so every fact key names a row of the same run and
    no dimension is recomputed per fact. The order fact is written before the
    others, which look their orders up in it. Ids are joined in their short form.
    Rows of the dimensions are kept while their keys are numbered, those of orders
    also for the order fact, unless an earlier attempt has written their dimension.

    A run that is only read for some columns can name them by table in ``columns``.
    All rows are then written with these columns and those that facts are built
    with, and tables without any are left out.
    """
    wanted = None if columns is None else {t: {*columns.get(t, ()), *LOOKUP_COLUMNS.get(t, ())} for t in {*columns, *LOOKUP_COLUMNS}}

    def rows(w: Warehouse, table: str) -> DataFrame:
        df = w.table(table)
        return with_full_ids(df if wanted is None else df.select(*(c for c in df.columns if c in wanted[table])))

    silver = {t: with_short_ids(df) for t, df in silver.items()}
    written: dict[str, DataFrame] = {}
    kept: list[DataFrame] = []
    add_key = keeping_rows(kept)
    resumed = store.track_progress and store.is_complete(run_id, "dim_order")
    orders = None if resumed else Warehouse(silver=silver, add_key=add_key).modelled_orders
    try:
        for tables in (DIMENSIONS, FACTS[:1], FACTS[1:]):
            w = Warehouse(silver=silver, gold={t: with_short_ids(df) for t, df in written.items()}, add_key=add_key, modelled_orders=orders)
            written |= store.write_tables(run_id, [(t, (lambda t=t: rows(w, t))) for t in tables if wanted is None or t in wanted], on_written)
    finally:
        for df in kept:
            df.unpersist()
    return written


@dataclass
class GoldResult:
    run_id: str
    tables: dict[str, DataFrame]
    counts: DataFrame
    published: bool


def gold_refresh(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    gold_root: str | LayerStore,
    run_id: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> GoldResult:
    """Build and publish all ten gold tables together."""
    store = _store(spark, gold_root)
    run = run_id or store.begin_run()
    tables = build_gold(spark, silver, store, run, on_written)
    store.publish(run, list(GOLD_TABLES))
    return GoldResult(run, tables, count_rows({t: tables[t] for t in GOLD_TABLES}), True)


# ---- validation gate ----------------------------------------------------------
GATE_SCHEMA = T.StructType(
    [
        T.StructField("total_checks", T.IntegerType()),
        T.StructField("failed_checks", T.IntegerType()),
        T.StructField("published", T.BooleanType()),
    ]
)


@dataclass
class GateResult:
    summary: DataFrame
    report: DataFrame
    failed_checks: int
    published: bool


def validate_and_publish(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    silver: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    store: LayerStore,
    run_id: str,
    expected_rows: Iterable[tuple[str, str, int]] | DataFrame,
    money_baseline: dict[str, object],
    expected_unknown: int | None,
    tolerance: float = 0.01,
    also_require: bool = True,
) -> GateResult:
    """Run the 80 checks on written gold; publish the run only if all pass.

    ``also_require`` lets a caller add an earlier gate (the silver gate in a
    warehouse refresh) to the publish decision.
    """
    row_tables = {("bronze", t): bronze[t] for t in bronze}
    row_tables.update({("silver", t): silver[t] for t in silver})
    row_tables.update({("gold", t): gold[t] for t in gold})
    report = V.validation_report(
        spark, silver, gold, row_tables, expected_rows, money_baseline, expected_unknown, tolerance
    )
    rows = report.collect()
    total, failed, ok = V.gate_summary(rows)
    publish = ok and also_require
    if publish:
        store.publish(run_id, list(GOLD_TABLES))
    summary = spark.createDataFrame([(total, failed, publish)], GATE_SCHEMA)
    return GateResult(summary, spark.createDataFrame(rows, report.schema), failed, publish)


def source_baselines(spark: SparkSession, raw: dict[str, DataFrame]):
    """Expected rows, money totals and Unknown-band count from the extracts."""
    expected, money_df, unknown_df = V.source_expectations(spark, raw)
    money = money_df.first().asDict()
    unknown = unknown_df.first()["expected_unknown"]
    return expected, money, unknown


# ---- end to end ---------------------------------------------------------------
STAGE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)


def warehouse_refresh(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    root: str,
    expected_rows=None,
    money_baseline: dict | None = None,
    expected_unknown: int | None = None,
    load_ts: _dt.datetime | None = None,
) -> DataFrame:
    """Silver gate, gold build and the 80-check gate over landed bronze.

    Gold is built from the staged silver even when the silver gate fails, so
    the validation report shows every problem at once; gold is published
    only when both gates pass. Runs that fail a gate leave no files. Returns one row per stage.
    """
    if expected_rows is None or money_baseline is None or expected_unknown is None:
        e, m, u = source_baselines(spark, bronze)
        expected_rows = e if expected_rows is None else expected_rows
        money_baseline = m if money_baseline is None else money_baseline
        expected_unknown = u if expected_unknown is None else expected_unknown
    silver_store = LayerStore(spark, f"{root}/silver")
    silver = silver_refresh(spark, bronze, silver_store, load_ts)
    silver_violations = silver.report.agg(F.sum("violations")).first()[0]
    store = LayerStore(spark, f"{root}/gold")
    run = store.begin_run()
    gold = build_gold(spark, silver.tables, store, run)
    gate = validate_and_publish(
        spark, bronze, silver.tables, gold, store, run, expected_rows, money_baseline, expected_unknown,
        also_require=silver.published,
    )
    if not gate.published:
        store.discard(run)
    if not silver.published:
        silver_store.discard(silver.run_id)
    stages = [
        ("silver_gate", "PASS" if silver.published else "FAIL", f"violations={silver_violations}"),
        ("gold_build", "PASS", f"tables={len(gold)}"),
        ("validation_gate", "PASS" if gate.failed_checks == 0 else "FAIL", f"failed_checks={gate.failed_checks}/80"),
        ("publish", "PASS" if gate.published else "FAIL", f"gold_run={run if gate.published else ''}"),
    ]
    return spark.createDataFrame(stages, STAGE_SCHEMA)


def refresh_from_csv(
    spark: SparkSession,
    csv_folder: str,
    root: str,
    expected_rows=None,
    money_baseline: dict | None = None,
    expected_unknown: int | None = None,
    load_ts: _dt.datetime | None = None,
) -> DataFrame:
    """End-to-end refresh: land the CSV extracts of ``csv_folder`` as bronze
    under ``root``, then run :func:`warehouse_refresh` on the landed tables.

    A parse error stops the run before anything is published; otherwise the
    stage report starts with the landing row count.
    """
    _, landed = land_bronze(spark, csv_folder, f"{root}/bronze")
    bronze = LayerStore(spark, f"{root}/bronze").read_current(list(RAW_TABLES))
    stages = warehouse_refresh(spark, bronze, root, expected_rows, money_baseline, expected_unknown, load_ts)
    total = landed.agg(F.sum("row_count")).first()[0]
    first = spark.createDataFrame([("bronze_landing", "PASS", f"rows={total}")], STAGE_SCHEMA)
    return first.unionByName(stages)
