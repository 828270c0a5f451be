"""A tiny, hand-built set of the eight raw tables for rule tests.

All ids, names and values here are made up for the tests. Each builder
returns plain tuples in declared column order; :func:`frames` turns a dict
of row lists into Spark DataFrames under the declared schemas.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martstar.sources.tables import RAW_SCHEMAS

D = Decimal


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _ts_or_none(v):
    return ts(v) if isinstance(v, str) else v


def order(oid, cid, status="delivered", purchase="2020-03-10 10:00:00", approved="2020-03-10 11:00:00",
          carrier="2020-03-11 09:00:00", delivered="2020-03-14 15:00:00", estimate="2020-03-25 00:00:00"):
    times = [_ts_or_none(v) for v in (purchase, approved, carrier, delivered, estimate)]
    return (oid, cid, status, *times)


def customer(cid, person, gender="M", age=30, zip_="01001", segment="Consumer", name="Ana Test", city="Town", state="ST"):
    return (cid, person, name, gender, age, zip_, city, state, segment)


def item(oid, n, product="p1", seller="s1", price="10.00", freight="2.00", discount="0.00",
         shipping="2020-03-12 00:00:00"):
    return (oid, n, product, seller, ts(shipping), None if price is None else D(price), D(freight), D(discount))


def payment(oid, n, value, kind="credit_card", installments=1):
    return (oid, n, kind, installments, D(value))


def review(rid, oid, score=5, created="2020-03-15 00:00:00", answered="2020-03-16 10:00:00", title=None, message=None):
    return (rid, oid, score, title, message, ts(created) if created else None, ts(answered) if answered else None)


def product(pid, category="toys", cost="4.00", price="12.00", weight=100, name="Ball", brand="Acme"):
    return (pid, category, name, brand, weight, 10, 10, 10, None if cost is None else D(cost), D(price))


def seller(sid, company="Shop", gender="F", age=40, zip_="01001"):
    return (sid, company, "Contact", gender, age, zip_, "Town", "ST")


def geo(zip_, lat=1.0, lng=2.0, city="Town", state="ST"):
    return (zip_, lat, lng, city, state)


def base_rows() -> dict[str, list[tuple]]:
    """One clean delivered order with two lines and one payment, plus lookups."""
    return {
        "order_headers": [order("o1", "c1")],
        "customers": [customer("c1", "u1")],
        "order_items": [item("o1", 1), item("o1", 2, product="p2", price="20.00", freight="3.00")],
        "order_payments": [payment("o1", 1, "35.00")],
        "order_reviews": [review("r1", "o1")],
        "products": [product("p1"), product("p2", cost="5.00", price="25.00")],
        "sellers": [seller("s1")],
        "geolocation": [geo("01001")],
    }


def frames(spark, rows: dict[str, list[tuple]]):
    return {t: spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}
