"""Stored publications: retention, discarded runs, quarantine and baselines."""

import datetime as dt
import tempfile

import pytest

from martstar.operators.contracts import silver_constraint_report
from martstar.plans import refresh as RF
from martstar.plans.baseline import compare_with_baseline, run_figures, save_baseline
from martstar.plans.model import Warehouse
from martstar.sources.publish import LayerStore
from martstar.sources.tables import RAW_TABLES
from minidata import base_rows, frames, item, order, product, seller


def store_in_new_folder(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="layer-"))


def test_superseded_and_stopped_runs_are_freed(spark):
    store = store_in_new_folder(spark)
    table = spark.range(3)
    elsewhere = LayerStore(spark, store.root)
    foreign = elsewhere.begin_run()
    elsewhere.write_table(foreign, "t", table)
    elsewhere.publish(foreign, ["t"])
    runs = [store.begin_run() for _ in range(4)]
    for k, run in enumerate(runs):
        store.write_table(run, "t", table)
        if k != 2:
            store.publish(run, ["t"])
            store.free_superseded(keep=2)
            assert store.read_current(["t"])["t"].count() == 3
    assert store.stored_runs() == sorted([foreign, runs[1], runs[3]])
    # Runs of other processes are named, not removed.
    assert store.superseded_runs(keep=2) == [foreign]
    with pytest.raises(ValueError):
        store.discard(foreign)
    with pytest.raises(ValueError):
        store.discard(runs[3])


def test_failed_silver_run_leaves_no_files(spark):
    store = store_in_new_folder(spark)
    RF.silver_refresh(spark, frames(spark, base_rows()), store)
    good = store.stored_runs()
    rows = base_rows()
    rows["order_items"].append(item("o1", 1))
    failed = RF.silver_refresh(spark, frames(spark, rows), store, discard_failed=True)
    assert not failed.published and failed.report.count() == 28
    assert store.stored_runs() == good == [store.current_run()]


def test_quarantine_holds_rows_with_their_reasons(spark):
    rows = base_rows()
    rows["order_headers"] += [order("o2", None, approved="2020-03-01 00:00:00"), order("o2", None, approved="2020-03-01 00:00:00")]
    rows["order_items"] += [item("o2", 1, price=None, discount="1.10"), item("o1", 1)]
    rows["products"].append(product("p3", name="x" * 101, weight=0))
    rows["sellers"].append(seller("s2", age=None))
    store = store_in_new_folder(spark)
    report = RF.quarantine_refresh(spark, frames(spark, rows), store, dt.datetime(2024, 1, 1))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("order_headers", "o2", "not_null,sequence"),
        ("order_items", "o2,1", "domain,not_null"),
        ("products", "p3", "domain,length"),
    ]
    silver = store.read_current(RAW_TABLES)
    assert all(r.violations == 0 for r in silver_constraint_report(silver).collect())
    assert {t: df.count() for t, df in silver.items()} == {t: len(set(rows[t])) - (t in ("order_headers", "order_items", "products")) for t in RAW_TABLES}
    kept = store.read_current(["quarantine_order_items"])["quarantine_order_items"].first()
    assert (kept.product_id, str(kept.discount_rate), kept.dwh_create_date) == ("p1", "1.10", dt.datetime(2024, 1, 1))


def test_baseline_stays_while_runs_drift(spark):
    store = store_in_new_folder(spark)
    with pytest.raises(ValueError):
        compare_with_baseline(run_figures(Warehouse(frames(spark, base_rows()))), store)
    save_baseline(run_figures(Warehouse(frames(spark, base_rows()))), store)
    rows = base_rows()
    rows["order_items"].append(item("o1", 3, price="7.50", freight="0.01"))
    for _ in range(2):
        found = compare_with_baseline(run_figures(Warehouse(frames(spark, rows))), store).collect()
        assert len(found) == 30
        drifted = {(r.layer, r.figure): str(r.difference) for r in found if r.status == "FAIL"}
        assert drifted == {("bronze", "order_items"): "1.00", ("silver", "order_items"): "1.00", ("gold", "fact_sales"): "1.00", ("gold", "price"): "7.50"}
    same = compare_with_baseline(run_figures(Warehouse(frames(spark, base_rows()))), store)
    assert {r.status for r in same.collect()} == {"PASS"}
