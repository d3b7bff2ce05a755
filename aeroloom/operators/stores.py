"""Stored tables from raw arrivals: first or last arrival per key, quarantine,
and the site dimension with co-located pruning.

First-write-wins and last-write-wins are aggregations of a struct whose first
field is the arrival order. Unlike a ``row_number`` window, the aggregation
combines rows map-side, so a key that repeats in a third of all rows is
reduced in every task before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroloom.functions.columns import location_key
from aeroloom.schemas import SITE_COLUMNS

AIR_KEY = ["site_code", "measurement_datetime"]
WEATHER_KEY = ["latitude", "longitude", "timestamp"]
TRAFFIC_KEY = ["measurement_datetime", "latitude", "longitude"]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str],
          agg) -> DataFrame:
    cols = df.columns
    ordered = [c for c in order if c not in keys]
    rest = [c for c in cols if c not in keys and c not in ordered]
    fields = [*ordered, *rest]
    if not fields:
        return df.select(*keys).distinct()
    picked = (df.groupBy(*keys)
              .agg(agg(F.struct(*[F.col(c) for c in fields])).alias("_r")))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_r.{c}").alias(c) for c in fields]).select(*cols)


def first_arrival(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ("seq",)) -> DataFrame:
    """Per key, the row earliest in ``order``, with all its columns."""
    return _pick(df, keys, order, F.min)


def last_arrival(df: DataFrame, keys: Sequence[str],
                 order: Sequence[str] = ("seq",)) -> DataFrame:
    """Per key, the row latest in ``order``, with all its columns."""
    return _pick(df, keys, order, F.max)


def null_key_reason(keys: Sequence[str]) -> Column:
    """'null_key' when any key part is NULL, else NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return F.when(cond, F.lit("null_key"))


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every key part present, and the rest with a reason column."""
    reason = null_key_reason(keys)
    good = df.filter(reason.isNull())
    bad = df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return good, bad


def store_first(arrivals: DataFrame, keys: Sequence[str],
                order: Sequence[str] = ("seq",)) -> DataFrame:
    """The stored table of a first-write-wins feed: NULL-keyed rows are left
    out (they go to quarantine), then the earliest arrival per key."""
    good, _ = split_null_keys(arrivals, keys)
    return first_arrival(good, keys, order)


def stored_air(air: DataFrame) -> DataFrame:
    return store_first(air, AIR_KEY)


def stored_weather(weather: DataFrame) -> DataFrame:
    return store_first(weather, WEATHER_KEY)


def stored_traffic(traffic: DataFrame) -> DataFrame:
    return store_first(traffic, TRAFFIC_KEY)


def current_sites(arrivals: DataFrame) -> DataFrame:
    """Per site_code the latest arrival; every column comes from it, NULLs
    included, so a later NULL name replaces an earlier name."""
    keep = [c for c in ["seq", *SITE_COLUMNS] if c in arrivals.columns]
    return last_arrival(arrivals.select(*keep).filter(F.col("site_code").isNotNull()),
                        ["site_code"])


def prune_colocated(sites: DataFrame, mode: str = "keep_active",
                    order: Sequence[str] = ("seq",)) -> DataFrame:
    """Remove sites shadowed by an active site at identical coordinates.

    ``keep_active`` keeps, per location, only the latest-arrived active site
    when there is an active one, and every site when all are closed.
    ``literal`` removes every site for which a different site at the same
    coordinates is active, so two active neighbours remove each other.
    Sites without coordinates always stay. ``order`` gives the arrival
    order of the site rows.
    """
    loc = Window.partitionBy("_loc")
    active = F.col("date_closed").isNull()
    df = sites.withColumn("_loc", location_key())
    if mode == "keep_active":
        arrival = F.struct(*[F.col(c) for c in order])
        df = df.withColumn("_max_active", F.max(F.when(active, arrival)).over(loc))
        keep = (F.col("_loc").isNull() | F.col("_max_active").isNull()
                | (active & (arrival == F.col("_max_active"))))
        return df.filter(keep).drop("_loc", "_max_active")
    if mode == "literal":
        df = (df.withColumn("_n_active", F.count(F.when(active, 1)).over(loc))
              .withColumn("_others", F.col("_n_active") - F.when(active, 1).otherwise(0)))
        keep = F.col("_loc").isNull() | (F.col("_others") == 0)
        return df.filter(keep).drop("_loc", "_n_active", "_others")
    raise ValueError(f"unknown pruning mode {mode!r}")


def pruned_sites(arrivals: DataFrame, mode: str = "keep_active") -> DataFrame:
    """The site table: latest arrival per site code, then co-located pruning."""
    return prune_colocated(current_sites(arrivals), mode)


def sites_in_authority(sites: DataFrame, name: str) -> DataFrame:
    """Exact, case-sensitive match on the local authority; NULL never matches."""
    return sites.filter(F.col("local_authority_name") == F.lit(name))


def distinct_locations(sites: DataFrame) -> DataFrame:
    """Distinct non-NULL coordinate pairs."""
    return (sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select((F.col("latitude") + 0.0).alias("latitude"),
                    (F.col("longitude") + 0.0).alias("longitude"))
            .distinct())


def site_per_location(sites: DataFrame) -> DataFrame:
    """One site per non-NULL location: an active one, else the earliest
    closed; ties by the lowest site code."""
    located = sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pick = F.min(F.struct(F.col("date_closed").isNotNull().alias("closed"),
                          F.col("date_closed").alias("date_closed"),
                          F.col("site_code").alias("site_code"),
                          F.col("latitude").alias("latitude"),
                          F.col("longitude").alias("longitude")))
    return (located.groupBy(location_key().alias("_loc"))
            .agg(pick.alias("_p"))
            .select("_p.latitude", "_p.longitude", "_p.site_code", "_p.date_closed"))


def display_sites(sites: DataFrame) -> DataFrame:
    """Per location keep the closed sites if there are any, otherwise all.
    Sites with a NULL coordinate form one group."""
    group = F.coalesce(location_key(), F.lit("<none>"))
    w = Window.partitionBy("_g")
    return (sites.withColumn("_g", group)
            .withColumn("_closed", F.count("date_closed").over(w))
            .filter((F.col("_closed") == 0) | F.col("date_closed").isNotNull())
            .drop("_g", "_closed"))
