"""Keeps published gold up to date as batches of extracts arrive.

Raw rows are stored batch by batch and never rewritten. An update looks at the
batches that gold does not hold yet, finds the orders, persons, products,
sellers and zips whose gold rows they can change, and builds only these anew,
from all their stored rows. Everything else is copied from the current
publication, with its surrogate keys. The ten tables and the list of batches
they hold are published together, so that an update that stopped is simply
repeated.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.functions.ids import with_full_ids, with_short_ids
from martstar.operators import calendar as cal
from martstar.operators import dimensions as dims
from martstar.operators import facts
from martstar.operators.cleaning import clean_all
from martstar.operators.keys import keeping_keys
from martstar.plans.model import Warehouse
from martstar.plans.refresh import build_gold
from martstar.session import new_run_folder
from martstar.sources.publish import LayerStore, count_rows
from martstar.sources.tables import GOLD_KEYS, GOLD_TABLES, RAW_SCHEMAS, RAW_TABLES

BATCHES = "loaded_batches"
SILVER_DATES = {
    "order_headers": cal.ORDER_TIMESTAMPS,
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date",),
}


def land_batch(raw: dict[str, DataFrame], batches: LayerStore, name: str | None = None) -> str:
    """Store a batch of raw rows; tables without new rows may be left out.

    A batch that comes again under the ``name`` of a stored one is not stored
    again. Rows that come again in another batch count once in gold, like other
    repeats; only points of a zip weigh in its centre each time.
    """
    if name in batches.published_runs():
        return name
    batch = name or batches.begin_run()
    batches.write_tables(batch, [(t, (lambda t=t: raw[t].select(*RAW_SCHEMAS[t].names))) for t in RAW_TABLES if t in raw])
    batches.publish(batch, [t for t in RAW_TABLES if t in raw])
    return batch


def _cleaned(batches: LayerStore, ids: list[str], load_ts: _dt.datetime | None) -> dict[str, DataFrame]:
    """Cleaned rows of some batches, with ids in short form; a table in none of them is empty."""
    held = batches.published_tables()
    paths = {t: [batches.table_path(b, t) for b in ids if t in held[b]] for t in RAW_TABLES}
    empty = {t: batches.spark.createDataFrame([], RAW_SCHEMAS[t]) for t in RAW_TABLES if not paths[t]}
    raw = {t: empty[t] if t in empty else batches.spark.read.schema(RAW_SCHEMAS[t]).parquet(*paths[t]) for t in RAW_TABLES}
    return {t: with_short_ids(df) for t, df in clean_all(raw, load_ts).items()}


def _ids(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts).distinct()


def _calendar_span(spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The calendar's bounds before and after, as one-row tables. Both ends are extremes, so new rows alone can move them."""
    before = old["dim_date"].agg(F.min("full_date").alias("start_date"), F.max("full_date").alias("end_date"))
    added = cal.calendar_bounds(new["order_headers"], new["order_items"], new["order_reviews"])
    after = before.union(added).agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    return tuple(spark.createDataFrame(b.collect(), b.schema) for b in (before, after))


def _newly_dated(table: DataFrame, dates: tuple[str, ...], before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders with a date that the calendar covers only now."""
    old, new = before.first(), after.first()
    if old == new or new["start_date"] is None:
        return table.select("order_id").limit(0)

    def inside(column: str, span) -> F.Column:
        return F.coalesce(F.to_date(column).between(F.lit(span["start_date"]), F.lit(span["end_date"])), F.lit(False))

    return table.where(reduce(F.Column.__or__, (inside(c, new) & ~inside(c, old) for c in dates))).select("order_id")


def _rebuilt_rows(old: dict[str, DataFrame], new: dict[str, DataFrame], rows: dict[str, DataFrame], scratch: LayerStore, run: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Per gold table the rows built anew, and the old rows that stay as they are.

    ``new`` holds the cleaned rows that gold lacks, ``rows`` all cleaned rows.
    """
    spark = scratch.spark

    def save(name: str, df: DataFrame) -> DataFrame:
        return scratch.write_table(run, name, df)

    before, after = _calendar_span(spark, old, new)
    rebuilt: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}

    def replace(table: str, built: DataFrame, changed: DataFrame) -> None:
        """``changed`` has the values of its one column whose old rows make way."""
        rebuilt[table] = save(table, built)
        kept[table] = old[table].join(changed, changed.columns, "left_anti")

    for table, source, key, build in (
        ("dim_product", "products", "product_id", dims.dim_product),
        ("dim_seller", "sellers", "seller_id", dims.dim_seller),
        ("dim_geolocation", "geolocation", "zip_code_prefix", dims.dim_geolocation),
    ):
        changed = save(f"new_{source}", new[source].select(key).distinct())
        replace(table, build(rows[source].join(changed, key, "left_semi"), keeping_keys(old[table])), changed)

    # Orders with any new row, and those that a new customer, product or seller or a longer calendar completes.
    orders, items = rows["order_headers"], rows["order_items"]
    touched = [new[t].select("order_id") for t in ("order_headers", "order_items", "order_payments", "order_reviews")]
    touched.append(orders.join(new["customers"].select("customer_id"), "customer_id", "left_semi").select("order_id"))
    touched += [items.join(new[t].select(k), k, "left_semi").select("order_id") for t, k in (("products", "product_id"), ("sellers", "seller_id"))]
    touched += [_newly_dated(rows[t], dates, before, after) for t, dates in SILVER_DATES.items()]
    order_ids = save("orders_touched", _ids(touched))

    def of_orders(table: str) -> DataFrame:
        return rows[table].join(order_ids, "order_id", "left_semi")

    # A person's buyer type depends on all of the person's orders.
    customers = rows["customers"]
    theirs = customers.join(of_orders("order_headers").select("customer_id"), "customer_id", "left_semi")
    persons = save("persons_touched", _ids([theirs.select("customer_unique_id"), new["customers"].select("customer_unique_id")]))
    customers = save("customers_touched", customers.join(persons, "customer_unique_id", "left_semi"))
    types = dims.customer_classification(customers, orders.join(customers.select("customer_id"), "customer_id", "left_semi"))
    replace("dim_customer", dims.dim_customer(customers, types, keeping_keys(old["dim_customer"])), persons)

    modelled = save("modelled_orders", dims.modelled_orders(of_orders("order_headers"), after, keeping_keys(old["dim_order"])))
    replace("dim_order", dims.dim_order(modelled), order_ids)
    replace("fact_orders", facts.fact_orders(modelled, kept["dim_customer"].unionByName(rebuilt["dim_customer"])), order_ids)
    lookup = facts.order_lookup(rebuilt["fact_orders"])
    products, sellers = (kept[t].unionByName(rebuilt[t]) for t in ("dim_product", "dim_seller"))
    replace("fact_payments", facts.fact_payments(of_orders("order_payments"), lookup), order_ids)
    replace("fact_sales", facts.fact_sales(of_orders("order_items"), lookup, products, sellers, after), order_ids)
    replace("fact_reviews", facts.fact_reviews(of_orders("order_reviews"), lookup, after), modelled.select("order_key"))

    rebuilt["dim_date"] = save("dim_date", cal.dim_date(after.where("start_date is not null")).join(old["dim_date"], "date_key", "left_anti"))
    kept["dim_date"] = old["dim_date"]
    return rebuilt, kept


def _changes(table: str, before: DataFrame, rebuilt: DataFrame, written: DataFrame) -> DataFrame:
    """Rows of the table, and how many of them are new or differ from the row they replace."""
    keys = list(GOLD_KEYS[table])
    values = F.struct(*(c for c in before.columns if c not in keys))
    # Both sides lie together by key, so each is shuffled once; the different rows of a key are few.
    known = before.groupBy(*keys).agg(F.collect_set(values).alias("_known"))
    now = rebuilt.groupBy(*keys).agg(F.collect_set(values).alias("_now"), F.count(F.lit(1)).alias("_rows"))
    counts = now.join(known, keys, "left").agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).alias("added_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNotNull(), F.size(F.array_except("_now", "_known")))), F.lit(0)).alias("changed_rows"),
    )
    total = written.agg(F.count(F.lit(1)).alias("row_count"))
    return total.crossJoin(F.broadcast(counts)).select(F.lit(table).alias("table_name"), "row_count", "added_rows", "changed_rows")


def update_gold(batches: LayerStore, gold: LayerStore, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Bring gold up to date with all stored batches and publish its ten tables together.

    The first update builds everything. Returns table_name, row_count, added_rows
    (rows whose business key is new) and changed_rows (rows of a known key with
    another value than before) per gold table. Without a new batch nothing is
    written and no row counts as added or changed.
    """
    spark = gold.spark
    landed = batches.published_runs()
    old = gold.read_current(GOLD_TABLES)
    loaded = [] if old is None else [r[0] for r in gold.read_current([BATCHES])[BATCHES].collect()]
    pending = [b for b in landed if b not in loaded]
    if old is not None and not pending:
        return reduce(DataFrame.union, [_changes(t, old[t], old[t].limit(0), old[t]) for t in GOLD_TABLES])

    rows = _cleaned(batches, landed, load_ts)
    run = gold.begin_run()
    if old is None:
        written = build_gold(spark, Warehouse(silver=rows).silver, gold, run)
        report = count_rows(written).select("table_name", "row_count", F.col("row_count").alias("added_rows"), F.lit(0).cast("long").alias("changed_rows"))
        counted = report.collect()
    else:
        old = {t: with_short_ids(df) for t, df in old.items()}
        scratch = LayerStore(spark, new_run_folder(spark, "gold-update"), track_progress=False)
        part = scratch.begin_run()
        rebuilt, kept = _rebuilt_rows(old, _cleaned(batches, pending, load_ts), rows, scratch, part)
        written = gold.write_tables(run, [(t, (lambda t=t: with_full_ids(kept[t].select(old[t].columns).unionByName(rebuilt[t])))) for t in GOLD_TABLES])
        report = reduce(DataFrame.union, [_changes(t, old[t], rebuilt[t].select(old[t].columns), written[t]) for t in GOLD_TABLES])
        counted = report.collect()
        scratch.discard(part)
    gold.write_table(run, BATCHES, spark.createDataFrame([(b,) for b in landed], "batch_id string"))
    gold.publish(run, [*GOLD_TABLES, BATCHES])
    return spark.createDataFrame(counted, report.schema)
