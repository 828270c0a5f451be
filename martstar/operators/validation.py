"""The validation suite: integrity, reconciliation and business-rule checks.

Every check returns rows with a ``status`` of 'PASS' or 'FAIL'. Checks are
written as anti joins, order-grain reductions and one-pass aggregates, so
each reads only the key columns it needs. :func:`validation_report` unions
all 80 checks into one report with a shared schema, and
:func:`gate_summary` turns that report into the publish decision.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.functions import rtrim_spaces, status_is, trim_spaces
from martstar.functions.ids import with_short_ids
from martstar.operators.calendar import calendar_bounds, dim_date
from martstar.operators.keys import distinct_by
from martstar.sources.tables import GOLD_KEYS, GOLD_TABLES, RAW_TABLES

PASS, FAIL = "PASS", "FAIL"


def _status(ok: Column) -> Column:
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def _by_table(pairs: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    """Columns by table, of (table, column) pairs."""
    tables: dict[str, set[str]] = {}
    for table, column in pairs:
        tables.setdefault(table, set()).add(column)
    return tables


# ---- row counts -------------------------------------------------------------
ROW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("expected_rows", T.LongType()),
    ]
)


def check_row_counts(
    spark: SparkSession,
    tables: dict[tuple[str, str], DataFrame],
    expected: Iterable[tuple[str, str, int]] | DataFrame,
) -> DataFrame:
    """Actual against expected rows per (layer, table); a missing table FAILs.

    ``tables`` maps (layer, table_name) to a DataFrame; the counts of all
    present tables are one job of unioned global aggregates.
    """
    exp = expected if isinstance(expected, DataFrame) else spark.createDataFrame(list(expected), ROW_COUNT_SCHEMA)
    counted = [
        df.agg(F.count(F.lit(1)).cast("long").alias("actual_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "actual_rows"
        )
        for (layer, name), df in tables.items()
    ]
    actual = _union(counted)
    joined = exp.join(actual, ["layer", "table_name"], "left")
    return joined.select(
        "layer",
        "table_name",
        "actual_rows",
        F.col("expected_rows").cast("long"),
        _status(F.col("actual_rows") == F.col("expected_rows")).alias("status"),
    )


# ---- grain ------------------------------------------------------------------
# What is read of gold to count its rows and keys.
GRAIN_COLUMNS = {t: set(GOLD_KEYS[t]) for t in GOLD_TABLES}


def _distinct_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The table's distinct keys, ids in short form.

    Checks that run together and ask for the same keys share one shuffle of them.
    """
    return with_short_ids(df.select(*keys)).distinct()


def grain_of(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(total_rows, distinct_keys); a composite key with a NULL part is a value."""
    return _count(df, "total_rows").crossJoin(F.broadcast(_count(_distinct_keys(df, keys), "distinct_keys")))


def check_grain(gold: dict[str, DataFrame]) -> DataFrame:
    """One row per gold table: rows equal distinct business keys."""
    parts = [
        grain_of(gold[t], GOLD_KEYS[t]).select(F.lit(t).alias("table_name"), "total_rows", "distinct_keys")
        for t in GOLD_TABLES
        if t in gold
    ]
    return _union(parts).withColumn("status", _status(F.col("total_rows") == F.col("distinct_keys")))


# ---- orphans ----------------------------------------------------------------
# (child_table, child_column, parent_table, parent_column, checked only when present)
RELATIONSHIPS: tuple[tuple[str, str, str, str, bool], ...] = (
    ("fact_sales", "order_key", "dim_order", "order_key", False),
    ("fact_sales", "customer_key", "dim_customer", "customer_key", False),
    ("fact_sales", "product_key", "dim_product", "product_key", False),
    ("fact_sales", "seller_key", "dim_seller", "seller_key", False),
    ("fact_sales", "shipping_limit_date_key", "dim_date", "date_key", False),
    ("fact_sales", "order_purchase_date_key", "dim_date", "date_key", False),
    ("fact_orders", "customer_key", "dim_customer", "customer_key", False),
    ("fact_orders", "order_purchase_date_key", "dim_date", "date_key", False),
    ("fact_payments", "order_key", "dim_order", "order_key", False),
    ("fact_payments", "customer_key", "dim_customer", "customer_key", False),
    ("fact_payments", "order_purchase_date_key", "dim_date", "date_key", False),
    ("fact_reviews", "order_key", "dim_order", "order_key", False),
    ("fact_reviews", "customer_key", "dim_customer", "customer_key", False),
    ("fact_reviews", "review_creation_date_key", "dim_date", "date_key", False),
    ("dim_order", "order_purchase_date_key", "dim_date", "date_key", False),
    ("dim_order", "order_approved_date_key", "dim_date", "date_key", False),
    ("dim_order", "order_delivered_carrier_date_key", "dim_date", "date_key", True),
    ("dim_order", "order_delivered_customer_date_key", "dim_date", "date_key", True),
    ("dim_order", "order_estimated_delivery_date_key", "dim_date", "date_key", False),
    ("dim_customer", "customer_zip_code_prefix", "dim_geolocation", "zip_code_prefix", False),
    ("dim_seller", "seller_zip_code_prefix", "dim_geolocation", "zip_code_prefix", False),
)
REFERENCE_COLUMNS = _by_table(pair for child, c, parent, p, _ in RELATIONSHIPS for pair in ((child, c), (parent, p)))


def _zip_form(c: Column, is_zip: bool) -> Column:
    return trim_spaces(c) if is_zip else c


def orphan_count(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                 only_present: bool = False) -> DataFrame:
    """Child rows whose value has no parent row; NULL is an orphan unless skipped."""
    is_zip = child_column.endswith("zip_code_prefix")
    values = child.select(_zip_form(F.col(child_column), is_zip).alias("_k"))
    if only_present:
        values = values.filter(F.col("_k").isNotNull())
    parents = parent.select(_zip_form(F.col(parent_column), is_zip).alias("_k")).distinct()
    return _count(values.join(parents, "_k", "left_anti"), "orphans")


def check_orphans(gold: dict[str, DataFrame]) -> DataFrame:
    """The 21 declared references, one row each with its orphan count.

    References are grouped by the parent they name: all child columns that
    point at one parent are unioned (tagged with their relationship) and
    meet that parent's distinct keys in a single anti join. That is six
    anti joins instead of twenty-one; the calendar, product, seller and zip
    parents are small, so adaptive execution broadcasts them and the fact
    columns pointing there are never shuffled. Relationships with no orphan
    get their zero from the fixed list of relationships.
    """
    by_parent: dict[tuple[str, str], list[int]] = {}
    for i, (_, _, parent, pcol, _) in enumerate(RELATIONSHIPS):
        by_parent.setdefault((parent, pcol), []).append(i)
    parts = []
    for (parent, pcol), rels in by_parent.items():
        is_zip = pcol.endswith("zip_code_prefix")
        refs = []
        for i in rels:
            child, col, _, _, only_present = RELATIONSHIPS[i]
            r = gold[child].select(F.lit(i).alias("_rel"), _zip_form(F.col(col), is_zip).alias("_k"))
            refs.append(r.filter(F.col("_k").isNotNull()) if only_present else r)
        keys = gold[parent].select(_zip_form(F.col(pcol), is_zip).alias("_k")).distinct()
        # Pre-aggregate per key: a hot key is one row per task, and lies where the anti join needs it.
        per_key = _union(refs).groupBy("_k").agg(*(F.count_if(F.col("_rel") == i).alias(str(i)) for i in rels))
        missing = per_key.join(keys, "_k", "left_anti").agg(*(F.sum(str(i)).alias(str(i)) for i in rels))
        parts.append(missing.unpivot([], [str(i) for i in rels], "_rel", "orphans").withColumn("_rel", F.col("_rel").cast("int")))
    counts = _union(parts)
    spark = next(iter(gold.values())).sparkSession
    listed = spark.createDataFrame(
        [(i, c, col, p) for i, (c, col, p, _, _) in enumerate(RELATIONSHIPS)],
        "_rel int, child_table string, child_column string, parent_table string",
    )
    return (
        listed.join(F.broadcast(counts), "_rel", "left")
        .orderBy("_rel")
        .select(
            "child_table",
            "child_column",
            "parent_table",
            F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"),
        )
        .withColumn("status", _status(F.col("orphans") == 0))
    )


# ---- set equality -----------------------------------------------------------
# (silver table, gold table, keys, also check gold -> silver)
SET_PAIRS: tuple[tuple[str, str, tuple[str, ...], bool], ...] = (
    ("order_headers", "dim_order", ("order_id",), True),
    ("customers", "dim_customer", ("customer_id",), True),
    ("order_items", "fact_sales", ("order_id", "order_item_id"), True),
    ("order_payments", "fact_payments", ("order_id", "payment_sequential"), False),
    ("order_reviews", "fact_reviews", ("review_id",), False),
    ("products", "dim_product", ("product_id",), False),
    ("sellers", "dim_seller", ("seller_id",), False),
)
SET_COLUMNS = {gold: set(keys) for _, gold, keys, _ in SET_PAIRS}


def missing_keys(source: DataFrame, target: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(missing_keys, added_keys): distinct keys of ``source`` absent from ``target``, and the other way round."""
    here = _distinct_keys(source, keys).withColumn("_here", F.lit(True))
    there = _distinct_keys(target, keys).withColumn("_there", F.lit(True))
    return here.join(there, list(keys), "full_outer").agg(
        F.count_if(F.col("_there").isNull()).cast("long").alias("missing_keys"),
        F.count_if(F.col("_here").isNull()).cast("long").alias("added_keys"),
    )


def check_set_equality(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """No silver record lost on the way to gold, and nothing in gold silver lacks."""
    parts = []
    for s, g, keys, both in SET_PAIRS:
        directions = [(s, g, "missing_keys")] + ([(g, s, "added_keys")] if both else [])
        rows = [
            F.struct(F.lit(source).alias("source_table"), F.lit(target).alias("target_table"), F.col(count).alias("missing_keys"))
            for source, target, count in directions
        ]
        parts.append(missing_keys(silver[s], gold[g], keys).select(F.inline(F.array(*rows))))
    return _union(parts).withColumn("status", _status(F.col("missing_keys") == 0))


# ---- money totals -----------------------------------------------------------
VALUE_MEASURES = (
    ("price", "order_items", "fact_sales"),
    ("freight_value", "order_items", "fact_sales"),
    ("payment_value", "order_payments", "fact_payments"),
)


def check_value_totals(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    baseline: dict[str, object],
    tolerance: float = 0.01,
) -> DataFrame:
    """Decimal totals agree between silver and gold, and gold and a baseline."""
    parts = []
    tol = F.lit(tolerance).cast("decimal(20,6)")
    for measure, s, g in VALUE_MEASURES:
        sv = silver[s].agg(F.sum(measure).cast("decimal(20,2)").alias("silver_value"))
        gv = gold[g].agg(F.sum(measure).cast("decimal(20,2)").alias("gold_value"))
        base = F.lit(baseline.get(measure)).cast("decimal(20,2)")
        ok = (F.abs(F.col("silver_value") - F.col("gold_value")) <= tol) & (F.abs(F.col("gold_value") - base) <= tol)
        parts.append(
            sv.crossJoin(F.broadcast(gv)).select(F.lit(measure).alias("measure"), "silver_value", "gold_value", _status(ok).alias("status"))
        )
    return _union(parts)


# ---- business rules ---------------------------------------------------------
def _rule(violations: DataFrame) -> DataFrame:
    return violations.select(F.col("violations").cast("long"), _status(F.col("violations") == 0).alias("status"))


def rule_canceled_undelivered(dim_order: DataFrame) -> DataFrame:
    """Canceled orders have neither a carrier nor a delivery date."""
    dated = F.col("order_delivered_carrier_date_key").isNotNull() | F.col("order_delivered_customer_date_key").isNotNull()
    return _rule(dim_order.agg(F.count_if(status_is("order_status", "canceled") & dated).alias("violations")))


def rule_delivered_has_date(dim_order: DataFrame) -> DataFrame:
    """Delivered orders have a customer delivery date."""
    missing = F.col("order_delivered_customer_date_key").isNull()
    return _rule(dim_order.agg(F.count_if(status_is("order_status", "delivered") & missing).alias("violations")))


def rule_reviews_delivered(fact_reviews: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Only delivered orders carry reviews."""
    statuses = dim_order.select("order_key", "order_status")
    joined = fact_reviews.select("order_key").join(statuses, "order_key")
    return _rule(joined.agg(F.count_if(~status_is("order_status", "delivered")).alias("violations")))


def rule_payments_reconcile(fact_sales: DataFrame, fact_payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per order, payments equal line price plus freight within a tolerance.

    Both facts are reduced to one row per order before they meet (a full
    outer join), so lines and payments never multiply.
    """
    sales = fact_sales.groupBy("order_key").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("sales_total"), F.lit(True).alias("_s")
    )
    paid = fact_payments.groupBy("order_key").agg(F.sum("payment_value").alias("paid_total"), F.lit(True).alias("_p"))
    both = sales.join(paid, "order_key", "full_outer")
    compared = F.col("_s").isNotNull() & F.col("_p").isNotNull()
    gap = F.abs(F.col("sales_total") - F.col("paid_total")) > F.lit(tolerance).cast("decimal(20,6)")
    summary = both.agg(
        F.count_if(compared).cast("long").alias("orders_compared"),
        F.count_if(compared & F.coalesce(gap, F.lit(False))).cast("long").alias("mismatches"),
        F.count_if(~compared).cast("long").alias("one_sided"),
    )
    return summary.withColumn("status", _status(F.col("mismatches") == 0))


def rule_purchase_date_agrees(fact_orders: DataFrame, dim_order: DataFrame) -> DataFrame:
    """fact_orders and dim_order hold the same purchase date key per order."""
    d = dim_order.select("order_key", F.col("order_purchase_date_key").alias("_dim_key"))
    joined = fact_orders.select("order_key", "order_purchase_date_key").join(d, "order_key")
    differs = ~F.coalesce(F.col("order_purchase_date_key") == F.col("_dim_key"), F.lit(False))
    return _rule(joined.agg(F.count_if(differs).alias("violations")))


def rule_unknown_band_count(dim_order: DataFrame, expected: int | None) -> DataFrame:
    """Unknown-band orders against canceled orders and an expected count."""
    counts = dim_order.agg(
        F.count_if(F.col("delivery_days_band") == "Unknown").cast("long").alias("unknown_orders"),
        F.count_if(status_is("order_status", "canceled")).cast("long").alias("canceled_orders"),
    )
    exp = F.lit(expected).cast("long")
    ok = (F.col("unknown_orders") == exp) & (F.col("canceled_orders") == exp)
    return counts.select(
        "unknown_orders",
        "canceled_orders",
        F.abs(F.col("unknown_orders") - F.col("canceled_orders")).alias("gap"),
        _status(ok).alias("status"),
    )


DATE_KEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("fact_sales", "shipping_limit_date_key"),
    ("fact_sales", "order_purchase_date_key"),
    ("fact_orders", "order_purchase_date_key"),
    ("fact_payments", "order_purchase_date_key"),
    ("fact_reviews", "review_creation_date_key"),
    ("dim_order", "order_purchase_date_key"),
    ("dim_order", "order_approved_date_key"),
    ("dim_order", "order_delivered_carrier_date_key"),
    ("dim_order", "order_delivered_customer_date_key"),
    ("dim_order", "order_estimated_delivery_date_key"),
)
CALENDAR_COLUMNS = _by_table([*DATE_KEY_COLUMNS, ("dim_date", "date_key")])


def check_calendar_coverage(gold: dict[str, DataFrame]) -> DataFrame:
    """Every date key of the facts and the order hub lies within the calendar."""
    by_table: dict[str, list[str]] = {}
    for t, c in DATE_KEY_COLUMNS:
        by_table.setdefault(t, []).append(c)
    def lowest(cols: list[str]) -> Column:
        mins = [F.min(c) for c in cols]
        return mins[0] if len(mins) == 1 else F.least(*mins)

    def highest(cols: list[str]) -> Column:
        maxes = [F.max(c) for c in cols]
        return maxes[0] if len(maxes) == 1 else F.greatest(*maxes)

    parts = [gold[t].agg(lowest(cols).alias("_lo"), highest(cols).alias("_hi")) for t, cols in by_table.items()]
    keys = _union(parts).agg(F.min("_lo").cast("int").alias("min_date_key"), F.max("_hi").cast("int").alias("max_date_key"))
    cal = gold["dim_date"].agg(F.min("date_key").cast("int").alias("calendar_min"), F.max("date_key").cast("int").alias("calendar_max"))
    ok = F.when(
        F.col("min_date_key").isNull(), F.lit(True)
    ).otherwise((F.col("min_date_key") >= F.col("calendar_min")) & (F.col("max_date_key") <= F.col("calendar_max")))
    return keys.crossJoin(F.broadcast(cal)).withColumn("status", _status(ok))


KEY_COLUMNS = {
    "fact_sales": {"order_id", "order_item_id", "customer_key", "product_key", "seller_key"},
    "dim_customer": {"customer_key", "customer_id"},
    "dim_product": {"product_key", "product_id"},
    "dim_seller": {"seller_key", "seller_id"},
}


def check_key_consistency(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Sales fact keys still resolve to the natural ids of their source line.

    Products and sellers are compared per line, customers per order, so that
    only the keys and ids in question move on to each dimension; unresolved keys
    count as mismatches. Source rows are shuffled once, to where they are joined.
    """
    fs, lines, orders = (with_short_ids(t) for t in (gold["fact_sales"], silver["order_items"], silver["order_headers"]))
    line = ["order_id", "order_item_id"]

    def compared(rows: DataFrame, dimension: str) -> DataFrame:
        """``rows`` with a column ``dimension``, true where the key has another id in the dimension, in place of key and id."""
        key, natural = f"{dimension}_key", f"{dimension}_id"
        ids = with_short_ids(gold[f"dim_{dimension}"].select(key, natural)).withColumnRenamed(natural, "_id")
        differs = ~F.coalesce(F.col("_id") == F.col(natural), F.lit(False))
        return rows.join(ids, key, "left").select(*(c for c in rows.columns if c not in (key, natural)), differs.alias(dimension))

    def mismatches(dimension: str) -> Column:
        return F.count_if(dimension).cast("long").alias(dimension)

    sold = fs.select(*line, "product_key", "seller_key").join(distinct_by(lines.select(*line, "product_id", "seller_id"), *line), line, "left").drop(*line)
    bought = fs.select("order_id", "customer_key").join(distinct_by(orders.select("order_id", "customer_id"), "order_id"), "order_id", "left").drop("order_id")
    # Sellers are few, so that products are looked up with what is left of the row.
    counts = (
        compared(compared(sold, "seller"), "product").agg(mismatches("product"), mismatches("seller"))
        .crossJoin(F.broadcast(compared(bought, "customer").agg(mismatches("customer"))))
    )
    return counts.unpivot([], ["customer", "product", "seller"], "dimension", "mismatches").withColumn(
        "status", _status(F.col("mismatches") == 0)
    )


# ---- expectations and the gate ----------------------------------------------
def source_expectations(spark: SparkSession, raw: dict[str, DataFrame]) -> tuple[DataFrame, dict, DataFrame]:
    """Control figures derived from the raw extracts, for runs with no
    externally supplied baseline.

    Expected rows: bronze and silver hold every extract row (silver
    geolocation one per trimmed zip); each gold table holds every distinct
    natural key of its source, so any record lost on the way fails. Money
    baselines are the extracts' totals; the expected Unknown-band count is
    the number of canceled orders. Returns (expected rows, money baseline as
    a one-row DataFrame's dict, expected unknown count as a one-row
    DataFrame).
    """
    rows: list[DataFrame] = []

    def add(layer: str, name: str, df: DataFrame) -> None:
        rows.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("expected_rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "expected_rows"
            )
        )

    for t in RAW_TABLES:
        add("bronze", t, raw[t])
        add("silver", t, raw[t] if t != "geolocation" else raw[t].select(rtrim_spaces("zip_code_prefix")).distinct())
    add("gold", "dim_customer", _distinct_keys(raw["customers"], ("customer_id",)))
    add("gold", "dim_geolocation", raw["geolocation"].select(rtrim_spaces("zip_code_prefix")).distinct())
    add("gold", "dim_product", _distinct_keys(raw["products"], ("product_id",)))
    add("gold", "dim_seller", _distinct_keys(raw["sellers"], ("seller_id",)))
    add("gold", "dim_date", dim_date(calendar_bounds(raw["order_headers"], raw["order_items"], raw["order_reviews"])))
    add("gold", "dim_order", _distinct_keys(raw["order_headers"], ("order_id",)))
    add("gold", "fact_orders", _distinct_keys(raw["order_headers"], ("order_id",)))
    add("gold", "fact_payments", _distinct_keys(raw["order_payments"], ("order_id", "payment_sequential")))
    add("gold", "fact_sales", _distinct_keys(raw["order_items"], ("order_id", "order_item_id")))
    add("gold", "fact_reviews", _distinct_keys(raw["order_reviews"], ("review_id",)))
    expected = _union(rows)
    money = (
        raw["order_items"].agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value"))
        .crossJoin(raw["order_payments"].agg(F.sum("payment_value").alias("payment_value")))
    )
    canceled = raw["order_headers"].filter(status_is("order_status", "canceled")).select("order_id").distinct()
    return expected, money, _count(canceled, "expected_unknown")


REPORT_COLUMNS = ("check_family", "check_name", "detail", "status")


def _as_report(df: DataFrame, family: str, name: Column) -> DataFrame:
    detail_cols = [c for c in df.columns if c != "status"]
    return df.select(
        F.lit(family).alias("check_family"),
        name.alias("check_name"),
        F.to_json(F.struct(*detail_cols)).alias("detail"),
        "status",
    )


def validation_report(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    row_count_tables: dict[tuple[str, str], DataFrame],
    expected_rows: Iterable[tuple[str, str, int]] | DataFrame,
    money_baseline: dict[str, object],
    expected_unknown: int | None,
    tolerance: float = 0.01,
) -> DataFrame:
    """All 80 checks as (check_family, check_name, detail, status) rows."""
    parts = [
        _as_report(
            check_row_counts(spark, row_count_tables, expected_rows),
            "row_counts",
            F.concat_ws(".", "layer", "table_name"),
        ),
        _as_report(check_grain(gold), "grain", F.col("table_name")),
        _as_report(check_orphans(gold), "orphans", F.concat_ws(".", "child_table", "child_column")),
        _as_report(check_set_equality(silver, gold), "set_equality", F.concat_ws("->", "source_table", "target_table")),
        _as_report(check_value_totals(spark, silver, gold, money_baseline, tolerance), "value_totals", F.col("measure")),
        _as_report(rule_canceled_undelivered(gold["dim_order"]), "business_rules", F.lit("canceled_undelivered")),
        _as_report(rule_delivered_has_date(gold["dim_order"]), "business_rules", F.lit("delivered_has_date")),
        _as_report(rule_reviews_delivered(gold["fact_reviews"], gold["dim_order"]), "business_rules", F.lit("reviews_delivered")),
        _as_report(
            rule_payments_reconcile(gold["fact_sales"], gold["fact_payments"], tolerance),
            "business_rules",
            F.lit("payments_reconcile"),
        ),
        _as_report(rule_purchase_date_agrees(gold["fact_orders"], gold["dim_order"]), "business_rules", F.lit("purchase_date_agrees")),
        _as_report(rule_unknown_band_count(gold["dim_order"], expected_unknown), "business_rules", F.lit("unknown_band_count")),
        _as_report(check_calendar_coverage(gold), "calendar_coverage", F.lit("date_keys_in_calendar")),
        _as_report(check_key_consistency(silver, gold), "key_consistency", F.col("dimension")),
    ]
    return _union(parts)


def gate_summary(report_rows: list) -> tuple[int, int, bool]:
    """(total_checks, failed_checks, published) from collected report rows."""
    total = len(report_rows)
    failed = sum(1 for r in report_rows if r["status"] != PASS)
    return total, failed, failed == 0
