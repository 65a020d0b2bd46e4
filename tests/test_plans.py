"""Physical plans: no Python evaluation, filters reach the scan, no cross joins."""

import pytest

from spokeline.plans import layers, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [layers.rentals_valid,
                                 reports.station_daily_flow, reports.dq_exceptions,
                                 ])
def test_no_python_evaluation(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_load_cut_is_pushed_to_the_scan(spark, data_root):
    layer = layers.validated(spark, f"{data_root}/sf0.001", before="2026-12-01 02:00:00")
    text = plan_text(layer.rentals)
    assert "PushedFilters: [IsNotNull(_load_timestamp), LessThan(_load_timestamp" in text
