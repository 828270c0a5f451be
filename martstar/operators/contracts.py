"""Table contracts as data operators.

Parquet tables do not enforce NOT NULL, widths, keys or CHECK rules, so each
rule is a count of breaking rows. A rule breaks only when it is false: a
NULL comparison passes, as a SQL CHECK does. Each job is one aggregate pass
per table (uniqueness adds one grouping on the key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martstar.functions.ids import with_short_ids
from martstar.operators.cleaning import LOAD_TIME
from martstar.operators.dimensions import DELIVERY_BANDS
from martstar.sources.tables import DEFAULT_WIDTH, GOLD_REQUIRED, SILVER_KEYS, SILVER_REQUIRED, SILVER_WIDTHS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _breaks(rule: Column) -> Column:
    """1 when a rule is false; NULL (unknown) passes."""
    return F.coalesce(~rule, F.lit(False))


def _long_counts(df: DataFrame, counts: dict[str, Column], name_col: str, value_col: str = "violations") -> DataFrame:
    """One aggregate of named counts, unpivoted to (name_col, value_col) rows."""
    stats = df.agg(*[F.count_if(c).cast("long").alias(n) for n, c in counts.items()])
    return stats.unpivot([], list(counts), name_col, value_col)


# ---- not null -------------------------------------------------------------
def not_null_rules(layer: str) -> dict[str, tuple[str, ...]]:
    return SILVER_REQUIRED if layer == "silver" else GOLD_REQUIRED


def enforce_not_null(silver: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of required columns: the silver rules, and the stricter gold
    rules for products and sellers."""
    parts = []
    for layer in ("silver", "gold"):
        for table, cols in not_null_rules(layer).items():
            df = silver[table]
            counts = {c: F.col(c).isNull() for c in cols}
            parts.append(
                _long_counts(df, counts, "column_name").select(
                    F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name", "violations"
                )
            )
    return _union(parts)


# ---- length -----------------------------------------------------------------
def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != LOAD_TIME]


def width_of(table: str, column: str) -> int:
    return SILVER_WIDTHS.get(table, {}).get(column, DEFAULT_WIDTH)


def _length_breaks(table: str, df: DataFrame) -> dict[str, Column]:
    return {c: F.char_length(F.col(c)) > width_of(table, c) for c in string_columns(df)}


def enforce_length(silver: dict[str, DataFrame]) -> DataFrame:
    """Values longer (in code points) than their declared silver width."""
    parts = []
    for table, df in silver.items():
        counts = {c: F.coalesce(b, F.lit(False)) for c, b in _length_breaks(table, df).items()}
        widths = F.create_map(*[x for c in counts for x in (F.lit(c), F.lit(width_of(table, c)))])
        parts.append(
            _long_counts(df, counts, "column_name").select(
                F.lit(table).alias("table_name"),
                "column_name",
                widths[F.col("column_name")].cast("int").alias("max_length"),
                "violations",
            )
        )
    return _union(parts)


# ---- unique -----------------------------------------------------------------
def duplicate_key_rows(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One-row count of rows whose key value occurs on two or more rows.

    NULL key parts group together. The grouping is partial on the map side,
    so a hot key costs one row per task before the shuffle.
    """
    per_key = with_short_ids(df.select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("violations"))


def enforce_unique(silver: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing a primary-key value with another row, per silver table."""
    parts = []
    for table, keys in SILVER_KEYS.items():
        if table not in silver:
            continue
        parts.append(
            duplicate_key_rows(silver[table], keys).select(
                F.lit("silver").alias("layer"),
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                "violations",
            )
        )
    return _union(parts)


# ---- domain -----------------------------------------------------------------
def domain_rules() -> dict[str, dict[str, Column]]:
    """Value-range rules per table; a rule breaks only when false."""
    def positive(c: str) -> Column:
        return F.col(c) > 0

    return {
        "order_items": {
            "price_positive": positive("price"),
            "freight_non_negative": F.col("freight_value") >= 0,
            "discount_in_range": (F.col("discount_rate") >= 0) & (F.col("discount_rate") <= 1),
        },
        "products": {
            "weight_positive": positive("product_weight_g"),
            "length_positive": positive("product_length_cm"),
            "height_positive": positive("product_height_cm"),
            "width_positive": positive("product_width_cm"),
            "cost_positive": positive("cost"),
            "price_positive": positive("price"),
        },
        "sellers": {
            "age_in_range": (F.col("seller_contact_age") >= 18) & (F.col("seller_contact_age") <= 100),
        },
        "dim_order": {
            "band_known": F.col("delivery_days_band").isin(*DELIVERY_BANDS),
        },
    }


def enforce_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """Rule breaks on order lines, products, sellers and delivery bands."""
    parts = []
    for table, rules in domain_rules().items():
        counts = {r: _breaks(rule) for r, rule in rules.items()}
        parts.append(
            _long_counts(tables[table], counts, "rule_name").select(
                F.lit(table).alias("table_name"), "rule_name", "violations"
            )
        )
    return _union(parts)


# ---- sequence ---------------------------------------------------------------
def sequence_rules() -> dict[str, Column]:
    p, a = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    c, d = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    return {
        "approved_after_purchase": a >= p,
        "carrier_after_approval": a <= c,
        "delivery_after_carrier": c <= d,
        "delivery_after_purchase": p <= d,
    }


def enforce_sequence(orders: DataFrame) -> DataFrame:
    """Lifecycle order purchase <= approval <= carrier <= delivery (NULL passes)."""
    counts = {r: _breaks(rule) for r, rule in sequence_rules().items()}
    return _long_counts(orders, counts, "rule_name").select(
        F.lit("order_headers").alias("table_name"), "rule_name", "violations"
    )


# ---- foreign key ------------------------------------------------------------
def enforce_foreign_key(
    child: DataFrame, child_table: str, child_column: str, parent: DataFrame, parent_table: str, parent_column: str
) -> DataFrame:
    """Child rows whose key has no parent row (a NULL key counts).

    An anti join; the parent side of the declared key is the calendar, whose
    size is bounded by its date span, so Spark may broadcast it.
    """
    orphans = child.select(F.col(child_column).alias("_k")).join(
        parent.select(F.col(parent_column).alias("_k")).distinct(), "_k", "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(parent_column).alias("parent_column"),
        "violations",
    )


# ---- silver gate report -----------------------------------------------------
SILVER_DOMAIN_TABLES = ("order_items", "products", "sellers")


def row_breaks(table: str, df: DataFrame) -> dict[str, Column]:
    """Per kind of rule that a single row can break, whether a row of ``table`` breaks one of that kind."""
    kinds: dict[str, list[Column]] = {
        "not_null": [F.col(c).isNull() for c in SILVER_REQUIRED[table]],
        "length": [F.coalesce(b, F.lit(False)) for b in _length_breaks(table, df).values()],
    }
    if table in SILVER_DOMAIN_TABLES:
        kinds["domain"] = [_breaks(r) for r in domain_rules()[table].values()]
    if table == "order_headers":
        kinds["sequence"] = [_breaks(r) for r in sequence_rules().values()]
    return {kind: reduce(Column.__or__, rules, F.lit(False)) for kind, rules in kinds.items()}


def with_reasons(table: str, df: DataFrame) -> DataFrame:
    """Rows with their key as one text (``row_key``) and the kinds of rules they break, sorted (``reasons``, empty for a good row)."""
    breaks = row_breaks(table, df)
    reasons = F.concat_ws(",", *(F.when(breaks[kind], kind) for kind in sorted(breaks)))
    key = F.concat_ws(",", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SILVER_KEYS[table]))
    return df.select("*", key.alias("row_key"), reasons.alias("reasons"))


def silver_constraint_report(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, constraint kind): rows breaking at least one rule.

    Kinds: not_null, length and unique on every table; domain on order
    lines, products and sellers; sequence on order headers. One aggregate
    pass per table for the row-level kinds, plus one key grouping.
    """
    parts = []
    for table, df in silver.items():
        row_kinds = _long_counts(df, row_breaks(table, df), "constraint_kind")
        unique = duplicate_key_rows(df, SILVER_KEYS[table]).select(
            F.lit("unique").alias("constraint_kind"), "violations"
        )
        parts.append(
            row_kinds.unionByName(unique).select(
                F.lit(table).alias("table_name"), "constraint_kind", F.col("violations").cast("long")
            )
        )
    return _union(parts)
