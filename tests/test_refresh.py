"""Landing, gating and atomic publication of the layers."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from martstar.plans import refresh as RF
from martstar.plans.model import Warehouse
from martstar.sources.csv_landing import land_bronze, read_csv_extract, split_records
from martstar.sources.publish import LayerStore
from martstar.sources.tables import GOLD_TABLES, RAW_SCHEMAS, RAW_TABLES
from minidata import base_rows, frames, item

HEADERS = {t: ",".join(f.name for f in RAW_SCHEMAS[t].fields) for t in RAW_TABLES}

# Made-up extract rows: quoted comma, doubled quote, leading-zero zip, CR LF inside quotes.
GOOD = {
    "order_headers": ['o1,c1, Delivered ,2020-03-10 10:00:00,2020-03-10 11:00:00.5,,2020-03-14 15:00:00,2020-03-25 00:00:00'],
    "customers": ['c1,u1,"Doe, ""Jo""",M,30,00501,Town,ST,Consumer'],
    "order_items": ["o1,1,p1,s1,2020-03-12 00:00:00,10.00,2.00,0.00"],
    "order_payments": ["o1,1,credit_card,1,12.00"],
    "order_reviews": ['r1,o1,5,,"line one\r\nline two",2020-03-15 00:00:00,2020-03-16 10:00:00'],
    "products": ["p1,toys,Ball,Acme,100,10,10,10,4.00,12.00"],
    "sellers": ['s1,Shop,Contact,F,40,00501,Town,ST'],
    "geolocation": ["00501,1.5,2.5,town,st", '00501 ,2.5,3.5,"Town",""'],
}


def write_extracts(folder, rows):
    os.makedirs(folder, exist_ok=True)
    for t in RAW_TABLES:
        with open(os.path.join(folder, f"{t}.csv"), "w", newline="") as f:
            f.write(HEADERS[t] + "\n" + "".join(r + "\n" for r in rows[t]))


def test_landing_keeps_values_exactly(spark):
    root = tempfile.mkdtemp(prefix="land-")
    write_extracts(f"{root}/csv", GOOD)
    run, report = land_bronze(spark, f"{root}/csv", f"{root}/bronze")
    assert {r["table_name"]: r["row_count"] for r in report.collect()} == {t: len(GOOD[t]) for t in RAW_TABLES}
    bronze = LayerStore(spark, f"{root}/bronze").read_current(RAW_TABLES)
    c = bronze["customers"].first()
    assert (c["customer_name"], c["customer_zip_code_prefix"]) == ('Doe, "Jo"', "00501")
    o = bronze["order_headers"].first()
    assert o["order_status"] == " Delivered " and o["order_delivered_carrier_date"] is None
    assert o["order_approved_at"] == dt.datetime(2020, 3, 10, 11, 0, 0, 500000)
    r = bronze["order_reviews"].first()
    assert r["review_comment_message"] == "line one\r\nline two" and r["review_comment_title"] is None
    g = sorted(bronze["geolocation"].collect(), key=lambda x: x["zip_code_prefix"])
    assert g[1]["zip_code_prefix"] == "00501 " and g[1]["geolocation_state"] == ""


def small_blocks(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)


@pytest.fixture
def file_settings(spark):
    names = [f"spark.sql.{n}" for n in ("files.maxPartitionBytes", "files.openCostInBytes", "files.minPartitionNum", "execution.arrow.maxRecordsPerBatch")]
    before = {n: spark.conf.get(n, None) for n in names}
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("size", [100, 1000, 20_000])
def test_large_file_is_landed_in_blocks(spark, file_settings, size):
    """Made-up reviews whose comments hold quotes and line breaks, some of them longer than several blocks."""
    rng, folder = random.Random(size), tempfile.mkdtemp(prefix="blocks-")
    comment = lambda: "".join(rng.choices(["a", "é", ",", '""', "\n", "\r\n", " x", "\n\n"], k=rng.choice([0, 3, 12, 90])))
    rows = [f'r{k},o{k},{k % 5},,"{comment()}",2020-03-15 00:00:00,' if k % 3 else f"r{k},o{k},,plain,,," for k in range(300)]
    for name, part in (("a", rows[:200]), ("b", rows[200:]), ("c", [])):
        os.makedirs(f"{folder}/order_reviews.csv", exist_ok=True)
        with open(f"{folder}/order_reviews.csv/{name}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(HEADERS["order_reviews"] + "\n" + "".join(r + "\n" for r in part))
    schema, path = RAW_SCHEMAS["order_reviews"], f"{folder}/order_reviews.csv"
    whole = sorted(map(str, read_csv_extract(spark, path, schema).collect()))
    small_blocks(spark, size)
    got = read_csv_extract(spark, path, schema, whole_file_bytes=10)
    assert len(whole) == 300 and sorted(map(str, got.collect())) == whole
    assert sorted(r.record for r in split_records(spark, path).collect()) == sorted(rows)
    assert got.schema == schema


def test_bad_value_in_a_block_fails(spark, file_settings):
    folder = tempfile.mkdtemp(prefix="blocks-")
    write_extracts(folder, GOOD | {"order_payments": [f"o{k},1,credit_card,{'x' if k == 70 else 1},12.00" for k in range(90)]})
    small_blocks(spark, 200)
    with pytest.raises(Exception, match="payment_installments is no int"):
        read_csv_extract(spark, f"{folder}/order_payments.csv", RAW_SCHEMAS["order_payments"], whole_file_bytes=10).collect()


@pytest.mark.parametrize(
    "table, good, bad",
    [("order_items", "10.00", "10.005"), ("order_items", "10.00", '"1,000.00"'), ("order_headers", "2020-03-10 10:00:00", "2020"), ("order_payments", ",1,12.00", ",1.5,12.00"),
     ("geolocation", "1.5", "1.5d"), ("geolocation", "1.5", " 1.5 "), ("order_payments", ",1,12.00", ',"1\n",12.00')],
)
def test_values_that_would_change_on_the_way_fail_the_run(spark, table, good, bad):
    root = tempfile.mkdtemp(prefix="land-")
    write_extracts(f"{root}/good", GOOD)
    run, _ = land_bronze(spark, f"{root}/good", f"{root}/bronze")
    write_extracts(f"{root}/bad", GOOD | {table: [row.replace(good, bad, 1) for row in GOOD[table]]})
    with pytest.raises(Exception):
        land_bronze(spark, f"{root}/bad", f"{root}/bronze")
    assert LayerStore(spark, f"{root}/bronze").current_run() == run


def test_bad_value_in_any_column_fails_and_keeps_previous_bronze(spark):
    root = tempfile.mkdtemp(prefix="land-")
    write_extracts(f"{root}/good", GOOD)
    first_run, _ = land_bronze(spark, f"{root}/good", f"{root}/bronze")
    bad = dict(GOOD)
    bad["products"] = ["p1,toys,Ball,Acme,x,10,10,10,4.00,12.00"]  # weight is not an integer
    write_extracts(f"{root}/bad", bad)
    with pytest.raises(Exception):
        land_bronze(spark, f"{root}/bad", f"{root}/bronze")
    assert LayerStore(spark, f"{root}/bronze").current_run() == first_run


def test_silver_publishes_only_when_clean(spark):
    root = tempfile.mkdtemp(prefix="silver-")
    clean = RF.silver_refresh(spark, frames(spark, base_rows()), root, dt.datetime(2024, 1, 1))
    assert clean.published and clean.report.count() == 28
    assert LayerStore(spark, root).current_run() == clean.run_id
    rows = base_rows()
    rows["order_items"].append(item("o1", 1))
    dirty = RF.silver_refresh(spark, frames(spark, rows), root)
    assert not dirty.published
    assert LayerStore(spark, root).current_run() == clean.run_id
    published = LayerStore(spark, root).read_current(["customers"])["customers"].first()
    assert published["dwh_create_date"] == dt.datetime(2024, 1, 1)


def test_gold_publishes_all_tables_at_once_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="gold-")
    silver = Warehouse(frames(spark, base_rows())).silver
    store = LayerStore(spark, root)

    class Stop(Exception):
        pass

    def stop_after_three(name, seen=[]):
        seen.append(name)
        if len(seen) == 3:
            raise Stop()

    with pytest.raises(Stop):
        RF.gold_refresh(spark, silver, root, run_id="run-a", on_written=stop_after_three)
    assert store.current_run() is None
    assert store.completed_tables("run-a", GOLD_TABLES) == {"dim_customer", "dim_geolocation", "dim_product"}
    resumed = RF.gold_refresh(spark, silver, root, run_id="run-a")
    assert store.current_run() == "run-a"
    straight = RF.gold_refresh(spark, silver, tempfile.mkdtemp(prefix="gold-"))
    for t in GOLD_TABLES:
        a, b = resumed.tables[t], straight.tables[t]
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), t
    counts = {r["table_name"]: r["row_count"] for r in resumed.counts.collect()}
    assert counts["fact_sales"] == 2 and counts["dim_order"] == 1


def test_validation_gate_publishes_clean_gold(spark):
    root = tempfile.mkdtemp(prefix="gate-")
    raw = frames(spark, base_rows())
    silver = RF.silver_refresh(spark, raw, f"{root}/silver")
    store = LayerStore(spark, f"{root}/gold")
    gold = RF.build_gold(spark, silver.tables, store, "run-1")
    expected, money, unknown = RF.source_baselines(spark, raw)
    gate = RF.validate_and_publish(spark, raw, silver.tables, gold, store, "run-1", expected, money, unknown)
    failed = [r for r in gate.report.collect() if r["status"] != "PASS"]
    assert gate.report.count() == 80
    assert failed == []
    assert gate.summary.first().asDict() == {"total_checks": 80, "failed_checks": 0, "published": True}
    assert store.current_run() == "run-1"


def test_csv_to_published_gold(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    write_extracts(f"{root}/csv", GOOD)
    stages = {r["stage"]: (r["status"], r["detail"]) for r in RF.refresh_from_csv(spark, f"{root}/csv", root).collect()}
    assert stages["bronze_landing"] == ("PASS", f"rows={sum(len(v) for v in GOOD.values())}")
    assert stages["silver_gate"][0] == "PASS"
    assert stages["validation_gate"] == ("PASS", "failed_checks=0/80")
    assert stages["publish"][0] == "PASS"
    gold = LayerStore(spark, f"{root}/gold").read_current(GOLD_TABLES)
    # 'town' and 'Town' tie ignoring case; the greater value as written wins
    assert gold["fact_sales"].count() == 1 and gold["dim_geolocation"].first()["geolocation_city"] == "town"


def test_reports_on_published_gold_equal_reports_on_lineage(spark, small_dir):
    from martstar.operators import analytics, reports

    w = Warehouse.from_folder(spark, small_dir)
    root = tempfile.mkdtemp(prefix="gold-")
    RF.gold_refresh(spark, w.silver, root)
    with pytest.raises(ValueError):
        Warehouse.from_published(spark, tempfile.mkdtemp(prefix="empty-"))
    published = Warehouse.from_gold(Warehouse.from_published(spark, root).gold(), silver=w.silver)
    for job in (analytics.monthly_revenue, analytics.seller_performance, reports.kpi_summary,
                reports.drill_across, reports.person_purchase_history):
        a, b = job(w), job(published)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), job.__name__


def test_validation_gate_keeps_last_good_gold_on_failure(spark):
    root = tempfile.mkdtemp(prefix="gate-")
    store = LayerStore(spark, f"{root}/gold")
    store.publish("good-run", list(GOLD_TABLES))
    rows = base_rows()
    rows["order_items"].append(item("o1", 1))
    raw = frames(spark, rows)
    silver = RF.silver_refresh(spark, raw, f"{root}/silver")
    gold = RF.build_gold(spark, silver.tables, store, "run-2")
    expected, money, unknown = RF.source_baselines(spark, raw)
    gate = RF.validate_and_publish(spark, raw, silver.tables, gold, store, "run-2", expected, money, unknown)
    assert gate.failed_checks > 0 and not gate.published
    assert store.current_run() == "good-run"
    failing = {r["check_name"] for r in gate.report.filter(F.col("status") == "FAIL").collect()}
    assert "price" in failing
