"""History ranges, history requests, pollution episodes, gap grids and stored tables."""

import datetime as dt

import pytest
from oracle import assert_same

from aeroloom.operators import history
from aeroloom.plans import history as H
from aeroloom.plans import history_sql, metrics_sql
from aeroloom.plans.inputs import Inputs
from aeroloom.plans.metrics import metric_trend_classifier
from aeroloom.session import run_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_range_matches_sql_and_prunes_dates(spark, sf001):
    stored = f"{run_dir(spark, 'test_history')}/history"
    H.write_history(spark, Inputs(spark, sf001).history, stored)
    out = H.site_history_range(spark, sf001, stored=stored)
    assert_same(out, sf001, history_sql.SITE_HISTORY_RANGE_SQL)
    filters = plan_of(out).split("PartitionFilters: [")[1].split("]")[0]
    assert ">=" in filters and "<=" in filters
    cut = "2024-06-11 00:00:00"
    parts = [H.site_history_range(spark, sf001, start=a, end=b, stored=stored).count()
             for a, b in (("2024-06-01 06:00:00", cut), (cut, "2024-06-30 18:00:00"))]
    assert sum(parts) == out.count() > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pollution_episodes_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(H.pollution_episodes(spark, path), path, history_sql.POLLUTION_EPISODES_SQL)


def test_classifier_trend_matches_sql(spark, sf001):
    assert_same(metric_trend_classifier(spark, sf001), sf001,
                metrics_sql.METRIC_TREND_CLASSIFIER_SQL, ordered=True)


def test_every_history_request_is_answered(spark, sf001):
    asked = spark.read.parquet(f"{sf001}/forecast_requests.parquet")
    rows = H.answer_history_requests(spark, sf001).collect()
    assert {r.scenario_id for r in rows} == {r.scenario_id for r in asked.collect()}
    at = {}
    for r in H.Inputs(spark, sf001).history.groupBy("datetime").count().collect():
        at[r.datetime] = r["count"]
    for r in rows:
        assert (r.site_code is not None) == (r.status == "ok")
        assert (r.datetime is None) == (r.status == "bad_time")
        if r.status == "no_data":
            assert r.datetime not in at
    now = dt.datetime(2024, 10, 1)
    assert all((r.datetime >= now) == (r.status == "future") for r in rows if r.datetime)


def test_episode_ends_at_a_missing_hour(spark):
    day = dt.datetime(2024, 1, 1)
    air = spark.createDataFrame(
        [("A", day + dt.timedelta(minutes=m), a, 1.0, None, float("nan"))
         for m, a in ((0, 4), (30, 1), (70, 5), (190, 4), (250, 3))],
        "site_code string, measurement_datetime timestamp, aqi int, no2 double, pm2_5 double, "
        "pm10 double")
    found = sorted((r.start_hour.hour, r.n_hours, r.worst_aqi) for r in history.episodes(air).collect())
    assert found == [(0, 2, 5), (3, 1, 4)]
