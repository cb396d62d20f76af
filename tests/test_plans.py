"""Physical-plan properties of the heavy jobs."""

from __future__ import annotations

import re

import pytest

from pulseboard.plans import dashboard, telemetry, weblogs

HEAVY = [telemetry.parse_readings, telemetry.message_rejects, telemetry.sliding_state_totals,
         telemetry.state_totals, telemetry.sliding_readings_replay, telemetry.ingest_audit,
         telemetry.duplicate_deliveries, dashboard.aggregate_source, dashboard.sample_and_hold,
         dashboard.latest_per_state, weblogs.page_popularity, weblogs.parse_visits]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", HEAVY, ids=[j.__name__ for j in HEAVY])
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job,levels", [(telemetry.parse_readings, 2),
                                        (dashboard.aggregate_source, 1)])
def test_each_json_level_is_parsed_once(spark, sf001, job, levels):
    plan = _plan(job(spark, sf001))
    assert len(re.findall(r"parseJson", plan)) == levels


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(weblogs.page_count(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan
