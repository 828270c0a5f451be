"""Every check passes on clean input and fails on its planted fault."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martstar.operators import validation as V
from martstar.operators.contracts import enforce_foreign_key, silver_constraint_report
from martstar.plans.model import Warehouse
from minidata import base_rows, frames, item, order, payment, review


@pytest.fixture(scope="module")
def clean(spark):
    rows = base_rows()
    rows["order_headers"].append(order("o2", "c1", "canceled", carrier=None, delivered=None))
    rows["order_items"].append(item("o2", 1))
    rows["order_payments"].append(payment("o2", 1, "12.00"))
    w = Warehouse(frames(spark, rows), load_ts=dt.datetime(2024, 1, 1))
    gold = {k: v.cache() for k, v in w.gold().items()}
    return w, w.silver, gold


def statuses(df, name_col):
    return {r[name_col]: r["status"] for r in df.collect()}


def test_clean_input_passes_everything(spark, clean):
    w, silver, gold = clean
    assert set(statuses(V.check_grain(gold), "table_name").values()) == {"PASS"}
    assert set(r["status"] for r in V.check_orphans(gold).collect()) == {"PASS"}
    assert set(r["status"] for r in V.check_set_equality(silver, gold).collect()) == {"PASS"}
    assert V.rule_canceled_undelivered(gold["dim_order"]).first()["status"] == "PASS"
    assert V.rule_delivered_has_date(gold["dim_order"]).first()["status"] == "PASS"
    assert V.rule_reviews_delivered(gold["fact_reviews"], gold["dim_order"]).first()["status"] == "PASS"
    assert V.rule_payments_reconcile(gold["fact_sales"], gold["fact_payments"]).first()["status"] == "PASS"
    assert V.rule_purchase_date_agrees(gold["fact_orders"], gold["dim_order"]).first()["status"] == "PASS"
    assert V.rule_unknown_band_count(gold["dim_order"], 1).first()["status"] == "PASS"
    assert V.check_calendar_coverage(gold).first()["status"] == "PASS"
    assert set(statuses(V.check_key_consistency(silver, gold), "dimension").values()) == {"PASS"}
    money = {"price": "40.00", "freight_value": "7.00", "payment_value": "47.00"}
    assert set(statuses(V.check_value_totals(spark, silver, gold, money), "measure").values()) == {"PASS"}
    assert silver_constraint_report(silver).agg(F.sum("violations")).first()[0] == 0


def test_missing_table_fails_row_counts(spark, clean):
    _, _, gold = clean
    tables = {("gold", "dim_order"): gold["dim_order"]}
    expected = [("gold", "dim_order", 2), ("gold", "fact_sales", 3)]
    got = {r["table_name"]: (r["actual_rows"], r["status"]) for r in V.check_row_counts(spark, tables, expected).collect()}
    assert got == {"dim_order": (2, "PASS"), "fact_sales": (None, "FAIL")}


def test_duplicated_fact_row_fails_grain(clean):
    _, _, gold = clean
    broken = {**gold, "fact_sales": gold["fact_sales"].unionByName(gold["fact_sales"].limit(1))}
    assert statuses(V.check_grain(broken), "table_name")["fact_sales"] == "FAIL"


def test_removed_product_fails_orphans(clean):
    _, _, gold = clean
    broken = {**gold, "dim_product": gold["dim_product"].filter(F.col("product_id") != "p2")}
    orphans = {(r["child_table"], r["child_column"]): r["status"] for r in V.check_orphans(broken).collect()}
    assert orphans[("fact_sales", "product_key")] == "FAIL"


def test_null_approval_loses_the_order_and_fails_set_equality(spark):
    rows = base_rows()
    rows["order_headers"].append(order("o9", "c1", approved=None))
    w = Warehouse(frames(spark, rows))
    got = {(r["source_table"], r["target_table"]): r["status"] for r in V.check_set_equality(w.silver, w.gold()).collect()}
    assert got[("order_headers", "dim_order")] == "FAIL"
    assert got[("dim_order", "order_headers")] == "PASS"


def test_changed_gold_price_fails_totals(spark, clean):
    _, silver, gold = clean
    bumped = gold["fact_sales"].withColumn(
        "price", F.when(F.col("order_item_id") == 1, F.col("price") + F.lit(0.02).cast("decimal(10,2)")).otherwise(F.col("price")).cast("decimal(10,2)")
    )
    money = {"price": "40.00", "freight_value": "7.00", "payment_value": "47.00"}
    got = statuses(V.check_value_totals(spark, silver, {**gold, "fact_sales": bumped}, money), "measure")
    assert got["price"] == "FAIL" and got["freight_value"] == "PASS"


def test_business_rule_faults(spark):
    rows = base_rows()
    rows["order_headers"] = [
        order("o1", "c1"),
        order("o2", "c1", "canceled", delivered=None),
        order("o3", "c1", "delivered", carrier=None, delivered=None),
    ]
    rows["order_reviews"] = [review("r1", "o1"), review("r2", "o2")]
    w = Warehouse(frames(spark, rows))
    d = w.dim_order
    assert V.rule_canceled_undelivered(d).first()["violations"] == 1
    assert V.rule_delivered_has_date(d).first()["violations"] == 1
    assert V.rule_reviews_delivered(w.fact_reviews, d).first()["violations"] == 1
    r = V.rule_unknown_band_count(d, 1).first()
    assert (r["unknown_orders"], r["canceled_orders"], r["gap"], r["status"]) == (2, 1, 1, "FAIL")


def test_shifted_date_key_and_short_calendar_fail(clean):
    _, _, gold = clean
    shifted = gold["fact_orders"].withColumn("order_purchase_date_key", F.col("order_purchase_date_key") + 1)
    assert V.rule_purchase_date_agrees(shifted, gold["dim_order"]).first()["status"] == "FAIL"
    short = gold["dim_date"].filter(F.col("date_key") > 20200310)
    assert V.check_calendar_coverage({**gold, "dim_date": short}).first()["status"] == "FAIL"
    fk = enforce_foreign_key(gold["fact_orders"], "fact_orders", "order_purchase_date_key", short, "dim_date", "date_key")
    assert fk.first()["violations"] > 0


def test_permuted_customer_keys_fail_only_key_consistency(spark):
    rows = base_rows()
    rows["customers"].append(("c2", "u2", "Bo", "F", 20, "01001", "Town", "ST", "Consumer"))
    rows["order_headers"].append(order("o2", "c2"))
    rows["order_items"].append(item("o2", 1))
    w = Warehouse(frames(spark, rows))
    gold = {k: v.cache() for k, v in w.gold().items()}
    n = gold["dim_customer"].count()
    permuted = gold["dim_customer"].withColumn("customer_key", (F.col("customer_key") % n) + 1)
    broken = {**gold, "dim_customer": permuted}
    assert set(statuses(V.check_grain(broken), "table_name").values()) == {"PASS"}
    assert set(r["status"] for r in V.check_orphans(broken).collect()) == {"PASS"}
    assert statuses(V.check_key_consistency(w.silver, broken), "dimension")["customer"] == "FAIL"


def test_silver_report_catches_planted_rows(spark):
    rows = base_rows()
    rows["order_items"].append(item("o1", 1))  # repeat
    rows["order_items"].append(item("o1", 3, price="0.00"))
    rows["order_headers"].append(order("o5", "c1", purchase="2020-03-10 10:00:00", approved="2020-03-09 10:00:00"))
    rows["sellers"].append(("s2", "Co", "X", "M", 17, "01001", "Town", "ST"))
    rows["customers"].append(("c" * 51, "u9", "N", "M", 20, "01001", "T", "S", "Consumer"))
    w = Warehouse(frames(spark, rows))
    got = {(r["table_name"], r["constraint_kind"]): r["violations"] for r in silver_constraint_report(w.silver).collect()}
    assert len(got) == 28
    assert got[("order_items", "unique")] == 2
    assert got[("order_items", "domain")] == 1
    assert got[("order_headers", "sequence")] == 1
    assert got[("sellers", "domain")] == 1
    assert got[("customers", "length")] == 1
