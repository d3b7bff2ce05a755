import pytest

from aeroloom.plans import history as H
from aeroloom.plans import history_sql as HS
from aeroloom.plans import sites as S
from oracle import assert_same

CASES = [
    (H.site_history, HS.SITE_HISTORY_SQL),
    (H.hourly_snapshot, HS.HOURLY_SNAPSHOT_SQL),
    (H.snapshot_map_layers, HS.SNAPSHOT_MAP_LAYERS_SQL),
    (H.training_frame, HS.TRAINING_FRAME_SQL),
    (H.air_with_site, HS.AIR_WITH_SITE_SQL),
    (H.weather_with_site_local, HS.WEATHER_WITH_SITE_LOCAL_SQL),
    (H.history_null_profile, HS.HISTORY_NULL_PROFILE_SQL),
    (H.null_profile_by_site, HS.NULL_PROFILE_BY_SITE_SQL),
    (H.site_daily_summary, HS.SITE_DAILY_SUMMARY_SQL),
    (S.site_batch_upsert, HS.SITE_BATCH_UPSERT_SQL),
    (S.prune_colocated_sites, HS.PRUNE_COLOCATED_SITES_SQL),
    (S.prune_colocated_literal, HS.PRUNE_COLOCATED_LITERAL_SQL),
    (S.authority_sites, HS.AUTHORITY_SITES_SQL),
    (S.site_per_location, HS.SITE_PER_LOCATION_SQL),
    (S.display_sites, HS.DISPLAY_SITES_SQL),
    (S.distinct_locations, HS.DISTINCT_LOCATIONS_SQL),
    (S.site_map_center, HS.SITE_MAP_CENTER_SQL),
    (S.default_scenario, HS.DEFAULT_SCENARIO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, tables):
    import os
    from oracle import data_root
    d = os.path.join(data_root(), tables)
    assert_same(job(spark, d), d, sql)


def test_chronological_order(spark, sf001):
    assert_same(H.chronological_history(spark, sf001), sf001,
                HS.CHRONOLOGICAL_HISTORY_SQL, ordered=True)


@pytest.mark.parametrize("job,sql", [
    (H.history_correlations, HS.HISTORY_CORRELATIONS_SQL),
    (H.correlations_by_site, HS.CORRELATIONS_BY_SITE_SQL),
    (H.history_histograms, HS.HISTORY_HISTOGRAMS_SQL),
], ids=["history_correlations", "correlations_by_site", "history_histograms"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_profiles_match_reference_sql(spark, job, sql, tables):
    import os
    from oracle import data_root
    d = os.path.join(data_root(), tables)
    assert_same(job(spark, d), d, sql, digits=7)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_csv_round_trip_equals_history(spark, tables):
    import os
    from oracle import data_root
    d = os.path.join(data_root(), tables)
    back = H.history_csv_roundtrip(spark, d)
    assert_same(back, d, HS.SITE_HISTORY_SQL)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from aeroloom.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
    # Made-up row for the test: text with commas, quotes, an empty string,
    # non-ASCII letters and NULL measures.
    values = {c: None for c in HISTORY_COLUMNS}
    import datetime as dt
    values.update(site_code="X1", site_name='Añez, "Court" Road', site_type="",
                  latitude=51.5, longitude=-0.25, datetime=dt.datetime(2024, 3, 31, 1, 0),
                  day_of_week=7, weather_description="light rain\nthen fog", no2=float("nan"))
    df = spark.createDataFrame([tuple(values[c] for c in HISTORY_COLUMNS)], HISTORY_SCHEMA)
    path = str(tmp_path / "csv")
    H.export_history_csv(df, path)
    back = H.read_history_csv(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
