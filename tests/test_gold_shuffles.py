"""How often the rows of gold are shuffled and recomputed."""

import datetime as dt
import tempfile

import pytest

from martstar.operators import facts
from martstar.operators import validation as V
from martstar.operators.keys import distinct_by
from martstar.plans import refresh as RF
from martstar.plans.model import Warehouse
from martstar.sources.publish import LayerStore
from minidata import base_rows, frames, item, order


def test_facts_look_orders_up_in_the_written_order_fact(spark):
    sources = {}

    class Store(LayerStore):
        def write_table(self, run_id, table, df):
            sources[table] = df.inputFiles()
            return super().write_table(run_id, table, df)

    silver = Warehouse(frames(spark, base_rows()), load_ts=dt.datetime(2024, 1, 1)).silver
    store = Store(spark, tempfile.mkdtemp(prefix="gold-"))
    RF.build_gold(spark, silver, store, store.begin_run())
    for table in ("fact_payments", "fact_sales", "fact_reviews"):
        assert any("/fact_orders/" in f for f in sources[table])
        assert not any("/dim_order/" in f for f in sources[table])


def test_payments_are_shuffled_once(spark):
    payment = ("o1", 1, "voucher", 1, 5)
    payments = spark.createDataFrame([payment] * 3 + [("o1", 2, None, None, None)] * 2 + [(None, 1, "voucher", 1, 5)], "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value int")
    orders = spark.createDataFrame([("o1", 7, 8, 20240101)], "order_id string, order_key long, customer_key long, order_purchase_date_key int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        built = facts.fact_payments(payments, orders)
        assert built._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert sorted(r["payment_sequential"] for r in built.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_distinct_rows_keep_nulls_and_columns(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "a", 3), (2, None, 3), (None, None, None), (None, None, None)], "x int, k string, y int")
    assert distinct_by(rows, "k").columns == ["x", "k", "y"]
    assert sorted(map(str, distinct_by(rows, "k").collect())) == sorted(map(str, rows.distinct().collect()))


def shuffles(spark, build):
    """The shuffles in the plan of the table that ``build`` gives, with every lookup shuffled."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return build()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_order_fact_reads_the_rows_kept_for_the_order_dimension(spark):
    cached = {}

    class Store(LayerStore):
        def write_table(self, run_id, table, df):
            cached[table] = "InMemoryRelation" in df._jdf.queryExecution().withCachedData().toString()
            return super().write_table(run_id, table, df)

    silver = Warehouse(frames(spark, base_rows()), load_ts=dt.datetime(2024, 1, 1)).silver
    store = Store(spark, tempfile.mkdtemp(prefix="gold-"))
    written = RF.build_gold(spark, silver, store, store.begin_run())
    assert cached["dim_order"] and cached["fact_orders"] and cached["dim_customer"]
    assert not any(df.storageLevel.useMemory for df in written.values())
    assert [r["order_id"] for r in written["fact_orders"].collect()] == ["o1"]


def test_key_consistency_shuffles_source_rows_once(spark):
    w = Warehouse(frames(spark, base_rows()))
    gold = {t: spark.createDataFrame(df.collect(), df.schema) for t, df in w.gold().items() if t in ("fact_sales", "dim_customer", "dim_product", "dim_seller")}
    # Two joins with the source rows and three with dimensions, of two sides each.
    assert shuffles(spark, lambda: V.check_key_consistency(w.silver, gold)) == 10
    assert {r["dimension"]: r["mismatches"] for r in V.check_key_consistency(w.silver, gold).collect()} == {"customer": 0, "product": 0, "seller": 0}


@pytest.fixture(scope="module")
def written(spark):
    """A model with faults for the checks to find, and its complete gold tables."""
    rows = base_rows()
    rows["order_headers"] += [order("o2", "c1"), order("o3", "nobody")]
    rows["order_items"] += [item("o2", 1, product="gone"), item("o3", 1)]
    w = Warehouse(frames(spark, rows), load_ts=dt.datetime(2024, 1, 1))
    return w, w.materialized().gold()


CHECKS = {
    "set_equality": (V.SET_COLUMNS, V.check_set_equality),
    "orphans": (V.REFERENCE_COLUMNS, lambda silver, gold: V.check_orphans(gold)),
    "grain": (V.GRAIN_COLUMNS, lambda silver, gold: V.check_grain(gold)),
    "calendar_coverage": (V.CALENDAR_COLUMNS, lambda silver, gold: V.check_calendar_coverage(gold)),
    "key_consistency": (V.KEY_COLUMNS, V.check_key_consistency),
}


@pytest.mark.parametrize("name", CHECKS)
def test_a_check_finds_the_same_in_gold_with_only_its_columns(written, name):
    w, gold = written
    columns, check = CHECKS[name]
    part = w.materialized(columns).gold()
    assert "customer_type" in gold["dim_customer"].columns and "customer_type" not in part["dim_customer"].columns
    assert sorted(map(str, check(w.silver, part).collect())) == sorted(map(str, check(w.silver, gold).collect()))


def test_buyer_types_are_not_derived_for_gold_that_is_read_without_them(spark):
    plans = {}

    class Store(LayerStore):
        def write_table(self, run_id, table, df):
            plans[table] = df._jdf.queryExecution().optimizedPlan().toString()
            return super().write_table(run_id, table, df)

    silver = Warehouse(frames(spark, base_rows()), load_ts=dt.datetime(2024, 1, 1)).silver
    for columns in (None, V.SET_COLUMNS):
        store = Store(spark, tempfile.mkdtemp(prefix="gold-"))
        RF.build_gold(spark, silver, store, store.begin_run(), columns=columns)
        assert ("Join LeftOuter" in plans["dim_customer"]) == (columns is None)
