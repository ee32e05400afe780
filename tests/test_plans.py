"""Physical plans stay JVM-side and pair-free: no cartesian product, no nested-loop
join, no row-at-a-time or Arrow Python UDF. Only ordered admission may run its
bounded final stretch as a grouped pandas step."""

import pytest

from zakatflow.plans.catalog import JOBS

STREAMS = {"live_collection_report", "payment_intake_stream", "disbursement_admission_stream"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
PANDAS_ALLOWED = {"disbursement_intake", "stock_after_admission"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_plan_has_no_pairs_and_no_python(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"
    if name not in PANDAS_ALLOWED:
        assert "FlatMapGroupsInPandas" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(JOBS["collection_report"](spark, sf001))
    assert "ReadSchema: struct<unit_id:bigint,kind:string,rice_kg" in text
    assert "note" not in text and "created_at" not in text


def test_newest_per_recipient_is_cut_before_the_shuffle(spark, sf001):
    text = plan_text(JOBS["other_disbursements"](spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
