"""Physical plans: filters reach the scans and no Python UDF runs."""

import pytest

from aeroloom.plans import features as FE
from aeroloom.plans import gaps as G
from aeroloom.plans import history as H


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_reaches_every_scan(spark, sf001):
    text = H.hourly_snapshot(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert sum("EqualTo(measurement_datetime" in p for p in pushed) == 2
    assert sum("EqualTo(timestamp" in p for p in pushed) == 1


@pytest.mark.parametrize("job", [H.hourly_snapshot, H.history_histograms, G.air_gap_plan,
                                 FE.asof_weather_match, FE.pollution_score])
def test_no_python_udf(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
