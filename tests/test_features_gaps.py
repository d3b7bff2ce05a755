import datetime as dt
import os
from types import SimpleNamespace

import pytest

from aeroloom.plans import features as FE
from aeroloom.plans import features_sql as FS
from aeroloom.plans import gaps as G
from aeroloom.plans import stores as ST
from aeroloom.plans.inputs import Inputs
from aeroloom.schemas import AIR_SCHEMA, WEATHER_SCHEMA
from oracle import data_root
from oracle import assert_same

CASES = [
    (ST.air_batch_store, FS.AIR_BATCH_STORE_SQL),
    (ST.weather_batch_store, FS.WEATHER_BATCH_STORE_SQL),
    (ST.traffic_batch_store, FS.TRAFFIC_BATCH_STORE_SQL),
    (ST.invert_levels, FS.INVERT_LEVELS_SQL),
    (ST.encode_levels, FS.ENCODE_LEVELS_SQL),
    (ST.calendar_features, FS.CALENDAR_FEATURES_SQL),
    (FE.asof_weather_match, FS.ASOF_WEATHER_MATCH_SQL),
    (FE.complete_cases, FS.COMPLETE_CASES_SQL),
    (FE.pollution_score, FS.POLLUTION_SCORE_SQL),
    (FE.quintile_labels, FS.QUINTILE_LABELS_SQL),
    (FE.quintile_labels_by_location, FS.QUINTILE_LABELS_BY_LOCATION_SQL),
    (FE.traffic_training_set, FS.TRAFFIC_TRAINING_SET_SQL),
    (FE.sequence_windows, FS.SEQUENCE_WINDOWS_SQL),
    (FE.label_encode, FS.LABEL_ENCODE_SQL),
    (G.air_gap_plan, FS.AIR_GAP_PLAN_SQL),
    (G.traffic_gap_plan, FS.TRAFFIC_GAP_PLAN_SQL),
    (G.weather_gap_plan, FS.WEATHER_GAP_PLAN_SQL),
    (G.feed_gap_summary, FS.FEED_GAP_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, tables):
    d = os.path.join(data_root(), tables)
    assert_same(job(spark, d), d, sql)


def test_weather_gap_order(spark, sf001):
    assert_same(G.weather_gap_plan(spark, sf001), sf001, FS.WEATHER_GAP_PLAN_SQL, ordered=True)


def test_batch_store_same_in_consecutive_batches_and_rerun(spark, sf001, tmp_path):
    from aeroloom.operators import stores
    from aeroloom.plans.stores import merge_in_batches
    from aeroloom.sources.tables import Tables
    from oracle import assert_same
    arrivals = Tables(spark, sf001).air_readings
    one = merge_in_batches(spark, arrivals, stores.AIR_KEY, str(tmp_path / "a"),
                           "measurement_datetime", str(tmp_path / "qa"))
    split = merge_in_batches(spark, arrivals, stores.AIR_KEY, str(tmp_path / "b"),
                             "measurement_datetime", str(tmp_path / "qb"),
                             seq_bounds=[5000, 10000, 15000])
    again = merge_in_batches(spark, arrivals, stores.AIR_KEY, str(tmp_path / "b"),
                             "measurement_datetime", str(tmp_path / "qb2"))
    cols = [c for c in one.columns if c != "date"]
    assert one.select(cols).exceptAll(split.select(cols)).count() == 0
    assert split.count() == again.count() == one.count()
    assert_same(one.select(cols), sf001, FS.AIR_BATCH_STORE_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_standardize_matches_reference_sql(spark, tables):
    d = os.path.join(data_root(), tables)
    # z of latitude divides by a tiny spread, so the engines agree to ~7 digits only.
    assert_same(FE.standardize(spark, d), d, FS.STANDARDIZE_SQL, digits=6)


def test_only_used_columns_of_complete_rows_are_matched(spark):
    start = dt.datetime(2024, 1, 1)
    own = {"latitude": 1.0, "longitude": 2.0}
    fill = lambda schema, **given: tuple(
        {**{f.name: "x" if f.dataType.typeName() == "string" else
            1.0 if f.dataType.typeName() == "double" else 1 for f in schema}, **own, **given}[f.name]
        for f in schema)
    air = [fill(AIR_SCHEMA, seq=i, site_code=site, measurement_datetime=start, **odd)
           for i, (site, odd) in enumerate([("A", {}), ("B", {"nh3": None}), ("C", {"nh3": float("nan")}),
                                            ("D", {"latitude": 5.0}), ("E", {"latitude": 6.0})])]
    # Made-up weather: the nearest one to D lacks a value that nothing else needs.
    weather = [fill(WEATHER_SCHEMA, seq=i, timestamp=start + dt.timedelta(minutes=m), **odd)
               for i, (m, odd) in enumerate([(5, {}), (3, {"latitude": 5.0, "dew_point": None}),
                                             (9, {"latitude": 5.0})])]
    raw = SimpleNamespace(air_readings=spark.createDataFrame(air, AIR_SCHEMA),
                          weather_readings=spark.createDataFrame(weather, WEATHER_SCHEMA))
    found = FE._complete(Inputs(spark, "", raw))
    assert found.columns == [*FE.USED_AIR, *FE.USED_WEATHER]
    assert [r.site_code for r in found.collect()] == ["A"]
