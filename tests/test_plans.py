"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import contextlib
import io
import re

import pytest

from martstar.plans import jobs
from table_oracle import table_set

PLANNED = [
    "dim_order",
    "fact_sales",
    "monthly_revenue",
    "monthly_aov",
    "seller_performance",
    "segment_sales",
    "kpi_summary",
    "drill_across",
    "seller_scorecard",
    "state_revenue",
    "person_purchase_history",
    "cohort_retention",
    "rule_payments_reconcile",
    "null_profile",
    "timeline_audit",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, name):
    text = plan_text(getattr(jobs, name)(spark, table_set("sf0.001")))
    for forbidden in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert forbidden not in text, (name, forbidden)


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.null_explanation(spark, table_set("sf0.001")))
    schema = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schema and all("order_id" not in s and "customer_id" not in s for s in schema)
    text = plan_text(jobs.monthly_review_score(spark, table_set("sf0.001")))
    reviews = [s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", text) if "review_" in s]
    assert reviews and all("review_comment_message" not in s for s in reviews)


@pytest.mark.parametrize("name", ["monthly_revenue", "discount_band_mix", "check_value_totals"])
def test_reports_rank_no_keys(spark, name):
    text = plan_text(getattr(jobs, name)(spark, table_set("sf0.001")))
    assert "row_number" not in text and "_key_bucket" not in text


def test_nested_loop_joins_only_meet_one_row_bounds(spark):
    text = plan_text(jobs.fact_sales(spark, table_set("sf0.001")))
    # every nested-loop join broadcasts its right side, the one-row calendar bounds
    joins = re.findall(r"BroadcastNestedLoopJoin \w+ (Build\w+)", text)
    assert joins and set(joins) == {"BuildRight"}
