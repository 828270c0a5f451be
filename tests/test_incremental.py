"""Updating gold batch by batch against building it at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from martstar.plans.incremental import land_batch, update_gold
from martstar.plans.model import Warehouse
from martstar.sources.publish import LayerStore
from martstar.sources.raw import read_raw
from martstar.sources.tables import GOLD_KEYS, GOLD_TABLES
from minidata import base_rows, customer, frames, geo, item, order, payment, product, review, seller

SURROGATES = {"customer_key": ("dim_customer", "customer_id"), "order_key": ("dim_order", "order_id"), "product_key": ("dim_product", "product_id"), "seller_key": ("dim_seller", "seller_id")}


def natural(gold):
    """Every table with natural keys in place of surrogate ones, as a set of rows."""
    names = {k: {r[0]: r[1] for r in gold[t].select(k, n).collect()} for k, (t, n) in SURROGATES.items()}

    def row(r):
        return tuple(names[c][v] if c in names else round(v, 9) if isinstance(v, float) else v for c, v in r.asDict().items() if c != "zip_code_key")

    rows = {t: [row(r) for r in gold[t].select(sorted(gold[t].columns)).collect()] for t in GOLD_TABLES}
    assert all(len(set(r)) == len(r) for r in rows.values())
    return {t: set(r) for t, r in rows.items()}


def keys_of(gold):
    dense = {t: {r[0]: r[1] for r in gold[t].select(GOLD_KEYS[t][0], gold[t].columns[0]).collect()} for t in ("dim_customer", "dim_product", "dim_seller", "dim_geolocation", "dim_order")}
    for t, keys in dense.items():
        assert sorted(keys.values()) == list(range(1, len(keys) + 1)), t
    return dense


def stores(spark):
    root = tempfile.mkdtemp(prefix="incremental-")
    return LayerStore(spark, f"{root}/batches"), LayerStore(spark, f"{root}/gold")


@pytest.fixture(scope="module")
def batches():
    """Made-up rows, each batch completing or changing what the one before left open."""
    first = base_rows()
    first["order_headers"] += [order("o2", "c2"), order("o3", "c-late"), order("o4", "c1", status="shipped", approved="2020-02-01 00:00:00")]
    first["customers"] += [customer("c2", "u2"), customer("c5", "u1")]
    first["order_items"] += [item("o2", 1, product="p-late"), item("o2", 2, seller="s-late"), item("o3", 1), item("o5", 1), item("o1", 3, shipping="2020-01-15 00:00:00")]
    second = {
        # An order placed before the calendar's first day; a second order of u1; a customer, a product and a seller that come late.
        "order_headers": [order("o5", "c5", purchase="2020-01-05 10:00:00", approved="2020-01-06 10:00:00", delivered="2031-01-01 00:00:00")],
        "customers": [customer("c-late", "u2")],
        "order_items": [item("o2", 3)],
        "order_payments": [payment("o2", 1, "12.00")],
        "order_reviews": [review("r2", "o2", created="2020-03-16 00:00:00")],
        "products": [product("p-late")],
        "sellers": [seller("s-late")],
        "geolocation": [geo("01001", lat=3.0), geo("02002")],
    }
    return first, second


def test_batches_give_the_same_gold_as_one_build(spark, batches):
    first, second = batches
    raw, gold = stores(spark)
    land_batch(frames(spark, first), raw)
    built = {r.table_name: r for r in update_gold(raw, gold).collect()}
    assert all(r.added_rows == r.row_count and not r.changed_rows for r in built.values())
    before, keys = natural(gold.read_current(GOLD_TABLES)), keys_of(gold.read_current(GOLD_TABLES))

    land_batch(frames(spark, second), raw, "second")
    report = {r.table_name: r for r in update_gold(raw, gold).collect()}
    after = gold.read_current(GOLD_TABLES)
    everything = {t: first[t] + second[t] for t in first}
    expected = natural(Warehouse(frames(spark, everything)).gold())
    assert natural(after) == expected
    assert all(now.items() >= keys[t].items() for t, now in keys_of(after).items())
    for t, r in report.items():
        assert r.row_count == len(expected[t]) and r.row_count - r.added_rows == len(before[t]), t
        assert r.changed_rows == len(expected[t] - before[t]) - r.added_rows, t
    # u1 has two records, u2 one from before: both persons become repeat buyers.
    assert report["dim_customer"].changed_rows == 3 and report["dim_date"].added_rows > 3000

    # The same batch again, then its rows once more in another batch.
    run = gold.current_run()
    land_batch(frames(spark, second), raw, "second")
    assert all(not r.added_rows and r.row_count == len(expected[r.table_name]) for r in update_gold(raw, gold).collect())
    assert gold.current_run() == run
    again = frames(spark, second)
    again.pop("geolocation")
    land_batch(again, raw)
    assert all(not r.added_rows and not r.changed_rows for r in update_gold(raw, gold).collect())
    assert natural(gold.read_current(GOLD_TABLES)) == expected
    assert gold.current_run() != run


def test_a_stopped_update_is_repeated(spark, batches, monkeypatch):
    first, second = batches
    raw, gold = stores(spark)
    land_batch(frames(spark, first), raw)
    update_gold(raw, gold)
    run = gold.current_run()
    land_batch(frames(spark, second), raw)
    with monkeypatch.context() as stopped:
        stopped.setattr(LayerStore, "publish", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            update_gold(raw, gold)
    assert gold.current_run() == run
    update_gold(raw, gold)
    assert natural(gold.read_current(GOLD_TABLES)) == natural(Warehouse(frames(spark, {t: first[t] + second[t] for t in first})).gold())


def test_extracts_split_by_purchase_time(spark, small_dir):
    tables = read_raw(spark, small_dir)
    late = F.coalesce(F.col("order_purchase_timestamp") >= F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(False))
    raw, gold = stores(spark)
    land_batch(tables | {"order_headers": tables["order_headers"].where(~late)}, raw)
    update_gold(raw, gold)
    land_batch({"order_headers": tables["order_headers"].where(late)}, raw)
    report = {r.table_name: r for r in update_gold(raw, gold).collect()}
    assert report["dim_order"].added_rows > 0 and report["dim_product"].added_rows == 0
    assert natural(gold.read_current(GOLD_TABLES)) == natural(Warehouse(tables).gold())
