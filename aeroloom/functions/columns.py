"""Column expressions of the domain: levels, calendar, scores, map layers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroloom.schemas import LEVELS, MIRROR

# Index of a traffic level to its map label and colour.
AIR_LABELS = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
AIR_COLORS = {1: "lime", 2: "cyan", 3: "yellow", 4: "orange", 5: "red"}
# Line weight of a density level on the traffic layer.
DENSITY_WEIGHTS = {"low": 1, "moderate_low": 3, "moderate": 5,
                   "moderate_high": 7, "high": 10}
# Colour of a flow level on the traffic layer.
FLOW_COLORS = {"low": "red", "moderate_low": "orange", "moderate": "yellow",
               "moderate_high": "cyan", "high": "lime"}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain(*mapping.items())])


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_key(lat: str | Column = "latitude",
                 lon: str | Column = "longitude") -> Column:
    """A string key for an exact coordinate pair.

    Adding 0.0 maps -0.0 to 0.0. Casting a double to string is exact and
    injective, and a NULL coordinate gives a NULL key, which never matches.
    A string key lets joins and aggregations on the same location reuse one
    hash partitioning instead of re-shuffling on normalised doubles.
    """
    return F.concat((col_of(lat) + F.lit(0.0)).cast("string"), F.lit(","),
                    (col_of(lon) + F.lit(0.0)).cast("string"))


def mirror_level(c: str | Column) -> Column:
    """Mirror a level exactly as written; anything else gives ``moderate``."""
    return F.coalesce(F.try_element_at(_literal_map(MIRROR), col_of(c)),
                      F.lit("moderate"))


def normalise_level(c: str | Column) -> Column:
    """Strip surrounding whitespace (spaces, tabs, newlines) and lower-case."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def level_code(c: str | Column) -> Column:
    """Ordinal code 0..4 of a normalised level; unknown values give NULL."""
    codes = {name: i for i, name in enumerate(LEVELS)}
    return F.try_element_at(_literal_map(codes), normalise_level(c)).cast("int")


def level_name(code: str | Column) -> Column:
    """Level name of an ordinal code 0..4."""
    return F.try_element_at(F.array(*[F.lit(x) for x in LEVELS]),
                            col_of(code).cast("int") + 1)


def alphabetical_level_index(c: str | Column) -> Column:
    """Position of a level among the five names in alphabetical order."""
    order = {name: i for i, name in enumerate(sorted(LEVELS))}
    return F.try_element_at(_literal_map(order), col_of(c)).cast("int")


def hour_floor(c: str | Column) -> Column:
    return F.date_trunc("hour", col_of(c))


def iso_day_of_week(c: str | Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(col_of(c)) + 1).cast("int")


def calendar_columns(time: str | Column) -> dict[str, Column]:
    """Hour, day, month, epoch seconds, weekday (Monday 0) and ISO day."""
    t = col_of(time)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "month": F.month(t).cast("int"),
        "epoch_seconds": F.unix_seconds(t).cast("long"),
        "weekday": F.weekday(t).cast("int"),
        "day_of_week": iso_day_of_week(t),
    }


def pollution_score() -> Column:
    """Proxy pollution score; the additions keep this order."""
    return ((((F.lit(4) * F.col("no2") + F.lit(3) * F.col("pm2_5"))
              + F.lit(2) * F.col("pm10"))
             + (F.lit(100) - F.lit(10) * F.col("wind_speed")))
            + F.col("clouds")).cast("double")


def round_tenths_half_away(c: Column) -> Column:
    """Round to 1 decimal, ties away from zero, judged on the exact binary
    value of the double.

    Spark's ``round`` works on the shortest decimal form, so 0.15 (stored as
    0.14999...) goes up to 0.2. Only values whose shortest form is a tie
    (``d.d5``) can differ. For those, ``x * 20`` is computed exactly as a sum
    ``s + err`` (``x * 16`` and ``x * 4`` are exact, and the two-sum error
    term is exact), which tells on which side of the tie the true value
    lies.
    """
    x = col_of(c)
    a, b = x * F.lit(16.0), x * F.lit(4.0)
    s = a + b
    bb = s - a
    err = (a - (s - bb)) + (b - bb)
    q = F.rint(s)
    decimal_tie = F.cast("string", x).rlike(r"^-?[0-9]+\.[0-9]5$")
    at_or_beyond = F.when(x > 0, (s > q) | ((s == q) & (err >= 0))) \
                    .otherwise((s < q) | ((s == q) & (err <= 0)))
    toward_zero = F.signum(x) * F.floor(F.abs(x) * F.lit(10.0)) / F.lit(10.0)
    return F.when(decimal_tie & ~at_or_beyond, toward_zero).otherwise(F.round(x, 1))


def air_label(aqi: str | Column = "aqi") -> Column:
    return F.try_element_at(_literal_map(AIR_LABELS), col_of(aqi))


def air_color(aqi: str | Column = "aqi") -> Column:
    return F.coalesce(F.try_element_at(_literal_map(AIR_COLORS), col_of(aqi)),
                      F.lit("cyan"))


def traffic_weight(density: str | Column = "traffic_density") -> Column:
    return F.coalesce(F.try_element_at(_literal_map(DENSITY_WEIGHTS),
                                       col_of(density)), F.lit(1)).cast("int")


def flow_color(flow: str | Column = "traffic_flow") -> Column:
    return F.coalesce(F.try_element_at(_literal_map(FLOW_COLORS), col_of(flow)),
                      F.lit("blue"))


def is_missing(c: str, dtype: str) -> Column:
    """NULL, or NaN for floating columns."""
    if dtype in ("double", "float"):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()
