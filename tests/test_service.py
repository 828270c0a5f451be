"""Service levels against results worked out by hand and against their SQL statements."""

import datetime as dt

import pytest

from martstar.operators import service
from martstar.sources.raw import read_table
from martstar.sources.tables import RAW_TABLES
from minidata import base_rows, frames, item, review
from table_oracle import assert_same_rows, oracle, table_set


def test_response_hours_by_hand(spark):
    rows = base_rows() | {
        "order_reviews": [
            review("r1", "o1", created="2020-03-15 00:00:00", answered="2020-03-15 10:59:00"),
            review("r1", "o1", created="2020-03-15 00:00:00", answered="2020-03-15 10:59:00"),
            review("r2", "o1", created="2020-03-16 00:00:00", answered="2020-03-14 23:00:00"),
            review("r3", "o1", created="2020-03-17 00:00:00", answered=None),
            review("r4", "o1", created="2020-04-01 00:00:00", answered=None),
            review("r5", "o1", created=None),
        ]
    }
    got = [tuple(r) for r in service.review_response_time(frames(spark, rows)["order_reviews"]).collect()]
    assert got == [("2020-03", 3, 2, -7.5, -25, 10, 10, 10), ("2020-04", 1, 0, None, None, None, None, None)]


def test_late_handovers_by_hand(spark):
    lines = frames(spark, {"order_items": [item("o1", 1), item("o1", 1), item("o1", 2), item("o1", 3), item("o2", 1, seller="s2")]})["order_items"]
    at = lambda day, hour: dt.datetime(2020, 3, day, hour)
    rows = [("o1", 1, at(12, 23)), ("o1", 2, at(13, 1)), ("o1", 2, at(13, 1)), ("o1", 3, None), ("o9", 1, at(20, 0))]
    handovers = spark.createDataFrame(rows, "order_id string, order_item_id long, carrier_handover_timestamp timestamp_ntz")
    got = {tuple(r) for r in service.seller_delivery_sla(lines, handovers).collect()}
    assert got == {("s1", 2, 1, 0.5), ("s2", 0, 0, None)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_service_levels_match_their_sql(spark, tables):
    folder, names = table_set(tables), (*RAW_TABLES, "line_handovers")
    read = lambda name: read_table(spark, folder, name)
    assert_same_rows(service.review_response_time(read("order_reviews")), *oracle(folder, service.REVIEW_RESPONSE_TIME_SQL, names), ordered=True)
    assert_same_rows(service.seller_delivery_sla(read("order_items"), read("line_handovers")), *oracle(folder, service.SELLER_DELIVERY_SLA_SQL, names))
