import pytest
from pyspark.sql import functions as F

from aeroloom.plans import history_sql as HS
from aeroloom.plans import history_updates as U
from aeroloom.schemas import HISTORY_COLUMNS
from oracle import duck, norm


def joined(tables_dir, share=None):
    """The history by key from the reference SQL, over all or the earliest arrivals."""
    con = duck(tables_dir)
    if share is not None:
        for t in U.SOURCES:
            con.execute(f"CREATE TABLE part_{t} AS SELECT * FROM {t} ORDER BY seq LIMIT "
                        f"(SELECT CAST(floor(count(*) * {share}) AS BIGINT) FROM {t})")
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM part_{t}")
    got = con.execute(HS.SITE_HISTORY_SQL)
    names = [c[0] for c in got.description]
    rows = [dict(zip(names, r)) for r in got.fetchall()]
    return {tuple(r[k] for k in U.KEY): tuple(norm(r[c]) for c in HISTORY_COLUMNS) for r in rows}


@pytest.mark.parametrize("share", [0.75, 0.4])
def test_update_reports_each_difference_and_stores_the_new_history(spark, sf0001, tmp_path, share):
    path = f"{tmp_path}/history"
    U.update_history(spark, sf0001, path, U.last_arrivals(spark, sf0001, share))
    got = {r.history_date: (r.added, r.removed, r.changed)
           for r in U.history_incremental_update(spark, sf0001, path).collect()}
    before, after = joined(sf0001, share), joined(sf0001)
    want = {}
    for key in before.keys() | after.keys():
        kind = 0 if key not in before else 1 if key not in after else 2
        if kind < 2 or repr(before[key]) != repr(after[key]):
            counts = want.setdefault(key[3].date(), [0, 0, 0])
            counts[kind] += 1
    assert want and got == {d: tuple(c) for d, c in want.items()}
    stored = U.read_history(spark, path).select(*HISTORY_COLUMNS).collect()
    assert sorted(map(repr, after.values())) == sorted(repr(tuple(map(norm, r))) for r in stored)
    assert U.update_history(spark, sf0001, path).count() == 0


def test_the_nth_arrival_is_found_by_counting(spark):
    values = [-5, 0, 1, 2, 3, 9_000_000, 9_000_001, 7 * 10 ** 15, (1 << 63) - 1]
    seq = spark.createDataFrame([(x,) for x in values], "seq long")
    assert [U._seq_at(seq, n) for n in range(len(values) + 1)] == [None, *values]
    assert U._seq_at(seq.limit(0), 1) is None


def test_only_keys_and_digests_are_shuffled_to_compare_histories(spark):
    rows = spark.createDataFrame(
        [("A", 1.0, 2.0, "2024-01-01 00:00:00", 0.0, float("nan"), None),
         ("B", 1.0, 2.0, "2024-01-01 00:00:00", 1.0, 2.0, "low")],
        "site_code string, latitude double, longitude double, datetime string, no2 double, "
        "co double, traffic_flow string").withColumn("datetime", F.col("datetime").cast("timestamp"))
    same = rows.withColumn("no2", F.when(F.col("no2") == 0, -0.0).otherwise(F.col("no2")))
    assert U._differences(rows, same).count() == 0
    moved = rows.withColumns({"traffic_flow": F.col("site_code"), "site_code": F.lit("B")}).limit(1)
    found = U._differences(rows, moved)
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 0, 1)]
    plan = found._sc._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    shuffled = [x for x in plan.split("\n\n") if "Exchange" in x.split("\n")[0]]
    assert not any("traffic_flow" in x for x in shuffled)
