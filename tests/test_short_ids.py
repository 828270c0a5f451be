"""Ids in their short form: equal when the texts are, and numbered alike."""

from martstar.functions.ids import with_full_ids, with_short_ids
from martstar.operators import validation as V
from martstar.operators.keys import with_surrogate_key
from martstar.plans.model import Warehouse
from minidata import base_rows, frames

IDS = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "", "x", " x", "a" * 16, "\u00e9" * 16, "z" * 32, "0" * 32, None]


def test_every_id_comes_back(spark):
    short = with_short_ids(spark.createDataFrame([(i, 1) for i in IDS], "order_id string, n int"))
    assert short.distinct().count() == len(IDS)
    assert [r["order_id"] for r in with_full_ids(short).collect()] == IDS
    assert len(short.first()["order_id"]) == 16


def test_short_ids_get_the_same_surrogate_keys(spark):
    rows = spark.createDataFrame([(i,) for i in IDS], "order_id string")
    keyed = [with_surrogate_key(df, "order_id", "order_key") for df in (rows, with_short_ids(rows))]
    assert sorted(map(str, keyed[0].collect())) == sorted(map(str, with_full_ids(keyed[1]).collect()))


def test_set_equality_shuffles_each_table_once(spark):
    w = Warehouse(frames(spark, base_rows()))
    gold = {g: w.silver[s] for s, g, _, _ in V.SET_PAIRS}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = V.check_set_equality(w.silver, gold)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2 * len(V.SET_PAIRS)
