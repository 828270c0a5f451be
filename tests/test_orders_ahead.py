"""Parcels by distance, products bought together and late-delivery risk: by hand, by brute force and by error bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martstar.operators import baskets, late_risk, parcels
from martstar.plans.model import Warehouse
from minidata import base_rows, customer, frames, geo, item, order, product, seller
from table_oracle import assert_same_rows, oracle, table_set


def model(spark, rows):
    return Warehouse(frames(spark, rows), dense_keys=False)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_model(request, spark):
    folder = table_set(request.param)
    return folder, Warehouse.from_folder(spark, folder, dense_keys=False)


def test_distances_match_their_sql(folder_and_model):
    folder, w = folder_and_model
    assert_same_rows(parcels.shipping_distance(w), *oracle(folder, parcels.SHIPPING_DISTANCE_SQL), ordered=True)


def test_affinity_matches_its_sql(folder_and_model):
    folder, w = folder_and_model
    expected = oracle(folder, baskets.PRODUCT_AFFINITY_SQL)
    assert_same_rows(baskets.product_affinity(w), *expected)
    assert_same_rows(baskets.product_affinity(w, block_products=1), *expected)


def test_parcels_by_hand(spark):
    late = dict(estimate="2020-03-12 00:00:00")
    rows = base_rows() | {
        "order_headers": [order("o1", "c1"), order("o2", "c2", **late), order("o3", "c3"), order("o4", "c1", status="shipped")],
        "customers": [customer("c1", "u1", zip_="01001 "), customer("c2", "u2", zip_="02002"), customer("c3", "u3", zip_="99999")],
        # o1: three lines of one seller; o2: two sellers; o3: a customer at an unknown zip; o4: not delivered.
        "order_items": [
            item("o1", 1), item("o1", 2), item("o1", 3), item("o2", 1), item("o2", 2, seller="s2", freight="7.00"), item("o3", 1), item("o4", 1),
        ],
        "sellers": [seller("s1"), seller("s2", zip_="02002")],
        # A quarter of the equator: 10,007.5 km.
        "geolocation": [geo("01001", 0.0, 0.0), geo("02002", 0.0, 90.0)],
    }
    got = [tuple(r) for r in parcels.shipping_distance(model(spark, rows)).collect()]
    assert got == [(0, 2, 6.5, 4.0, 0.5), (10000, 1, 2.0, 4.0, 1.0), (None, 1, 2.0, 4.0, 0.0)]


def test_large_baskets_lose_no_pair(spark):
    orders = {"a": range(40), "b": range(20, 60), "c": [1, 50], "d": [7]}
    rows = spark.createDataFrame([(o, f"p{k:02}") for o, ks in orders.items() for k in ks], "order_id string, product_id string")
    expected = {}
    for held in orders.values():
        for a in held:
            for b in held:
                if a < b:
                    expected[f"p{a:02}", f"p{b:02}"] = expected.get((f"p{a:02}", f"p{b:02}"), 0) + 1
    for block in (3, 39, 1000):
        assert {(a, b): n for a, b, n in baskets.basket_pairs(rows, block).collect()} == expected


def test_risk_is_close_to_outcomes(spark):
    w = Warehouse.from_folder(spark, table_set("sf0.1"), dense_keys=False)
    days = F.datediff(F.to_date(F.col("order_estimated_delivery_date_key").cast("string"), "yyyyMMdd"), F.to_date(F.col("order_purchase_date_key").cast("string"), "yyyyMMdd"))
    orders = w.dim_order.select("order_id", "order_purchase_date_key", days.alias("days"), F.col("is_late").cast("int").alias("late")).toPandas()
    risk = late_risk.late_delivery_risk(w).toPandas()
    new = orders.order_purchase_date_key >= 20250101
    assert sorted(risk.order_id) == sorted(orders.order_id[new])
    assert risk.late_probability.between(0, 1).all()
    past = orders[~new & orders.late.notna()]
    known = orders[new & orders.late.notna()].merge(risk, on="order_id")
    rule = known.days.map(past.groupby("days").late.mean()).fillna(past.late.mean())
    error = lambda guess: ((guess - known.late) ** 2).mean()
    print("mean squared error", error(known.late_probability), "by promised days alone", error(rule))
    assert error(known.late_probability) <= 1.02 * error(rule)


def test_risk_by_hand(spark):
    """Sellers differ, promised days don't: only the seller that is late raises the risk, and later facts change nothing."""
    late = dict(delivered="2020-03-30 10:00:00")
    past = [order(f"a{k}", "c1", **(late if k % 2 else {})) for k in range(200)]
    when = dict(purchase="2025-03-10 10:00:00", approved="2025-03-10 11:00:00", estimate="2025-03-25 00:00:00")
    lines = [item(f"a{k}", 1, seller="s2" if k % 2 else "s1") for k in range(200)]
    lines += [item("n1", 1, seller="s1"), item("n2", 1, seller="s2"), item("n2", 2, seller="s2")]

    def risk(**later):
        new = [order("n1", "c1", **when, **later), order("n2", "c1", **when, **later), order("n3", "none", **when, **later)]
        rows = base_rows() | {"order_headers": past + new, "order_items": lines, "sellers": [seller("s1"), seller("s2")]}
        return {r.order_id: r.late_probability for r in late_risk.late_delivery_risk(model(spark, rows)).collect()}

    got = risk(carrier=None, delivered=None, status="created")
    assert set(got) == {"n1", "n2", "n3"}
    # 100 of 200 were late; s2 was late 100 times where 50 were expected: (100 + 25) / (50 + 25).
    assert got["n2"] == pytest.approx(0.5 * 125 / 75) and got["n1"] == pytest.approx(0.5 * 25 / 75) and got["n3"] == pytest.approx(0.5)
    assert risk(carrier="2025-03-11 10:00:00", delivered="2025-04-20 10:00:00") == got


def test_risk_without_past(spark):
    rows = base_rows() | {"order_headers": [order("o1", "c1")]}
    got = late_risk.late_delivery_risk(model(spark, rows), cutoff=dt.date(2020, 1, 1)).collect()
    assert [tuple(r) for r in got] == [("o1", 0.5)]
