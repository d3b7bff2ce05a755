"""Feature jobs: as-of weather match, proxy traffic labels, sequences,
encodings, standardisation and splits."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.functions import columns as C
from aeroloom.functions.columns import location_key
from aeroloom.operators import asof, ranks, sequences
from aeroloom.plans.inputs import Inputs
from aeroloom.schemas import (AIR_COLUMNS, LEVELS, REG_FEATURES, SEQ_FEATURES,
                              WEATHER_MEASURES)
from aeroloom.session import ensure_checkpoint_dir, run_dir

QUINTILES = [0.2, 0.4, 0.6, 0.8]
SPLIT_SEED = 42


def join_small(big: DataFrame, small: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Attach a small per-group table (one row per group, or one row in all)
    with a broadcast left join; without groups a constant key is used."""
    if by:
        return big.join(F.broadcast(small), by, "left")
    one = F.lit(0).alias("_one")
    return (big.withColumn("_one", F.lit(0))
            .join(F.broadcast(small.select("*", one)), "_one", "left").drop("_one"))


# ---------------------------------------------------------------- as-of match

def weather_match(inp: Inputs, tolerance_seconds: int = 1800) -> DataFrame:
    """Stored air with the nearest stored weather at the same place."""
    air = inp.air.select(*[c for c in AIR_COLUMNS if c != "seq"])
    return asof.asof_nearest(air, inp.weather, ["site_code", "measurement_datetime"],
                             "measurement_datetime", "timestamp", WEATHER_MEASURES,
                             tolerance_seconds, matched_time="weather_time")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN in floating columns) in ``subset`` (all
    columns by default)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in subset or df.columns:
        cond = cond & ~C.is_missing(c, types[c])
    return df.filter(cond)


def asof_weather_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored air reading with the nearest weather within 30 minutes."""
    return weather_match(Inputs(spark, tables_dir))


def complete_cases(spark: SparkSession, tables_dir: str,
                   subset: list[str] | None = None) -> DataFrame:
    """As-of matched rows with no missing value in any column."""
    return drop_incomplete(weather_match(Inputs(spark, tables_dir)), subset)


#: What scores and training rows are made of.
USED_AIR = ["site_code", "measurement_datetime", "latitude", "longitude", "pm2_5", "pm10", "no2",
            "so2", "co", "o3"]
USED_WEATHER = ["temp", "pressure", "humidity", "wind_speed", "clouds", "visibility"]


def _complete(inp: Inputs) -> DataFrame:
    """The used columns of the matched rows that have no missing value in any column.

    Missing values are looked for before the match, so the other columns aren't shuffled
    for it. The nearest weather counts, even if it is incomplete.
    """
    air = drop_incomplete(inp.air.select(*[c for c in AIR_COLUMNS if c != "seq"]))
    types = dict(inp.weather.dtypes)
    whole = ~reduce(or_, [C.is_missing(c, types[c]) for c in WEATHER_MEASURES])
    matched = asof.asof_nearest(air.select(*USED_AIR), inp.weather.withColumn("_whole", whole),
                                ["site_code", "measurement_datetime"], "measurement_datetime",
                                "timestamp", [*USED_WEATHER, "_whole"])
    return matched.where("_whole").drop("_whole", "matched_time")


def pollution_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proxy pollution score per complete matched reading."""
    df = _complete(Inputs(spark, tables_dir))
    return df.select("site_code", "measurement_datetime",
                     C.pollution_score().alias("aqi_score"))


# ----------------------------------------------------------- quintile labels

def quintile_label(score: Column, cuts: list[Column]) -> Column:
    """low..high by strict comparison with the four cuts; a score on a cut
    goes up; NULL stays NULL."""
    expr = F.when(score.isNull(), F.lit(None).cast("string"))
    for name, cut in zip(LEVELS, cuts):
        expr = expr.when(score < cut, F.lit(name))
    return expr.otherwise(F.lit(LEVELS[-1]))


def label_by_quintiles(scored: DataFrame, by: list[str] | None = None,
                       approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Add ``traffic_flow`` from the quintiles of ``aqi_score``, globally
    or per group. The scored rows are kept in the checkpoint folder, as finding
    the cuts and applying them reads them several times."""
    by = by or []
    ensure_checkpoint_dir(scored.sparkSession)
    scored = scored.checkpoint()
    if approximate:
        cuts = ranks.approx_quantiles(scored, "aqi_score", QUINTILES, by, accuracy)
    else:
        cuts = ranks.exact_quantiles(scored, "aqi_score", QUINTILES, by)
    # One row of cuts is broadcast. One per group grows with the groups, so Spark decides.
    joined = scored.join(cuts, by, "left") if by else join_small(scored, cuts)
    label = quintile_label(F.col("aqi_score"), [F.col(f"q{i}") for i in range(4)])
    return joined.withColumn("traffic_flow", label).drop("q0", "q1", "q2", "q3")


def _scored(inp: Inputs) -> DataFrame:
    return _complete(inp).withColumn("aqi_score", C.pollution_score())


def quintile_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global quintile label of each pollution score."""
    df = label_by_quintiles(_scored(Inputs(spark, tables_dir)))
    return df.select("site_code", "measurement_datetime", "aqi_score", "traffic_flow")


def quintile_labels_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile labels with cuts computed per exact location."""
    scored = _scored(Inputs(spark, tables_dir)).withColumn("_loc", location_key())
    df = label_by_quintiles(scored, ["_loc"])
    return df.select("site_code", "latitude", "longitude", "measurement_datetime",
                     "aqi_score", "traffic_flow")


def quintile_labels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile labels from approximate cuts (rank error below 1%)."""
    df = label_by_quintiles(_scored(Inputs(spark, tables_dir)), approximate=True)
    return df.select("site_code", "measurement_datetime", "aqi_score", "traffic_flow")


# ------------------------------------------------------------- training set

TRAINING_SET_COLUMNS = [
    "site_code", "measurement_datetime", "latitude", "longitude", "pm2_5", "pm10", "no2",
    "so2", "co", "o3", "temp", "pressure", "humidity", "wind_speed", "clouds",
    "visibility", "hour", "weekday", "epoch_seconds", "aqi_score", "traffic_flow",
    "traffic_density", "flow_index",
]


def training_set(inp: Inputs) -> DataFrame:
    """Proxy traffic labels from pollution and weather: complete matched
    readings, calendar features, score, quintile flow, mirrored density and
    the alphabetical flow index."""
    cal = C.calendar_columns("measurement_datetime")
    scored = _scored(inp).select(
        "*", cal["hour"].alias("hour"), cal["weekday"].alias("weekday"),
        cal["epoch_seconds"].alias("epoch_seconds"))
    labelled = label_by_quintiles(scored)
    return labelled.select(
        *[c for c in TRAINING_SET_COLUMNS if c not in ("traffic_density", "flow_index")],
        C.mirror_level("traffic_flow").alias("traffic_density"),
        C.alphabetical_level_index("traffic_flow").alias("flow_index"),
    ).select(*TRAINING_SET_COLUMNS)


def traffic_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of the traffic imputation model."""
    return training_set(Inputs(spark, tables_dir))


# ---------------------------------------------------------------- sequences

def ranked_training(inp: Inputs) -> DataFrame:
    """Training rows ranked per exact location by (time, site code)."""
    ts = training_set(inp).withColumn("_loc", location_key())
    return sequences.ranked_within(ts, ["_loc"], ["measurement_datetime", "site_code"])


def seq_feature_array() -> Column:
    return F.array(*[F.col(c).cast("double") for c in SEQ_FEATURES])


def ranked_features(inp: Inputs) -> DataFrame:
    """Each training row's rank at its location, label and own features."""
    return ranked_training(inp).select("_loc", "_rank", "site_code", "measurement_datetime",
                                       F.col("flow_index").alias("label"),
                                       seq_feature_array().alias("_features"))


def with_sequences(ranked: DataFrame, length: int = 24, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row of :func:`ranked_features` with at least ``length`` predecessors at its
    location: its label, the columns ``keep`` and the preceding rows' features, oldest first."""
    return sequences.preceding_windows(ranked, ["_loc"], F.col("_features"), length).select(
        "site_code", "measurement_datetime", "label", F.col("window").alias("features"), *keep)


def sequence_frame(inp: Inputs, length: int = 24) -> DataFrame:
    """The label and preceding features of all training rows that have a full sequence."""
    return with_sequences(ranked_features(inp), length)


def sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each training row with the 24 preceding rows' features."""
    return sequence_frame(Inputs(spark, tables_dir))


def sequence_keys(inp: Inputs, length: int = 24) -> DataFrame:
    """Keys and labels of the rows that have a full sequence, without
    building the sequences: exactly the rows ranked ``length`` or later."""
    return (ranked_training(inp).filter(F.col("_rank") >= length)
            .select("site_code", "measurement_datetime", F.col("flow_index").alias("label")))


# ------------------------------------------------------------------- splits

def key_hash(cols: list[str], seed: int) -> Column:
    """A deterministic 64-bit hash of the key columns and a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def unit_hash(cols: list[str], seed: int) -> Column:
    """The key hash mapped to [0, 1)."""
    return (F.pmod(key_hash(cols, seed), F.lit(1 << 53)).cast("double")
            / float(1 << 53))


def random_split_column(cols: list[str], test: float = 0.2, seed: int = SPLIT_SEED) -> Column:
    """'test' for a deterministic share of keys, else 'train'."""
    return F.when(unit_hash(cols, seed) < F.lit(test), "test").otherwise("train")


def stratified_split_frame(rows: DataFrame, label: str, key: list[str], test: float = 0.3,
                           seed: int = SPLIT_SEED, approximate: bool = False) -> DataFrame:
    """Per label with m rows, exactly round(test * m) (half to even) rows by
    hash order are 'test'; the approximate form thresholds the hash at a
    per-label sketch quantile instead of ranking."""
    h = rows.withColumn("_h", unit_hash(key, seed))
    if approximate:
        cut = (h.groupBy(label)
               .agg(F.percentile_approx("_h", test, 10000).alias("_cut")))
        out = h.join(F.broadcast(cut), label).withColumn(
            "split", F.when(F.col("_h") < F.col("_cut"), "test").otherwise("train"))
        return out.drop("_h", "_cut")
    counts = h.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    ranked = ranks.ranks(h, [label], ["_h", *key], rank_col="_r")
    out = ranked.join(F.broadcast(counts), label).withColumn(
        "split", F.when(F.col("_r") < F.bround(F.lit(test) * F.col("_m"), 0),
                        "test").otherwise("train"))
    return out.drop("_h", "_r", "_m")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 split of the sequence rows keeping each class's share."""
    keys = sequence_keys(Inputs(spark, tables_dir))
    return stratified_split_frame(keys, "label", ["site_code", "measurement_datetime"]) \
        .select("site_code", "measurement_datetime", "label", "split")


def stratified_split_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate stratified 70/30 split for very large sequence sets."""
    keys = sequence_keys(Inputs(spark, tables_dir))
    return stratified_split_frame(keys, "label", ["site_code", "measurement_datetime"],
                                  approximate=True) \
        .select("site_code", "measurement_datetime", "label", "split")


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Balanced class weights n / (k * n_c) per label value."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return join_small(counts, total).select(
        F.col(label), F.col("count").cast("long"),
        (F.col("_n") / (F.col("_k") * F.col("count"))).cast("double").alias("weight"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights of the traffic labels in the training part."""
    split = stratified_split(spark, tables_dir)
    return balanced_weights(split.filter(F.col("split") == "train"), "label")


def random_split(spark: SparkSession, tables_dir: str, test: float = 0.2,
                 seed: int = SPLIT_SEED) -> DataFrame:
    """Reproducible 80/20 split of the history rows by key hash."""
    key = ["site_code", "latitude", "longitude", "datetime"]
    h = Inputs(spark, tables_dir).history.select(*key)
    return h.withColumn("split", random_split_column(key, test, seed))


# ------------------------------------------------------- encodings, scaling

def sorted_codes(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values sorted by binary string order, coded 0..k-1.
    The distinct values are few (sites, types, levels), so ranking them in
    one window is bounded."""
    from pyspark.sql import Window
    vals = df.select(F.col(column).cast("string").alias("value")) \
        .filter(F.col("value").isNotNull()).distinct()
    w = Window.orderBy(F.col("value").cast("binary"))
    return vals.select(F.lit(column).alias("column"), "value",
                       (F.row_number().over(w) - 1).cast("int").alias("code"))


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted-order codes of site code, site type and flow label."""
    h = Inputs(spark, tables_dir).history
    parts = [sorted_codes(h, c) for c in ("site_code", "site_type", "traffic_flow")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def regression_features(history: DataFrame, site_codes: DataFrame) -> DataFrame:
    """The 17 regression features of each history row, in order, with the
    row key. ``site_codes`` maps site_code values to their codes."""
    cal = C.calendar_columns("datetime")
    codes = site_codes.select(F.col("value").alias("site_code"),
                              F.col("code").cast("double").alias("site_code_enc"))
    df = history.join(codes, "site_code", "left")
    feats = {
        "site_code_enc": F.col("site_code_enc"),
        "latitude": F.col("latitude"), "longitude": F.col("longitude"),
        "hour": cal["hour"], "day": cal["day"], "month": cal["month"],
        "weekday": cal["weekday"],
        "traffic_flow": C.level_code("traffic_flow"),
        "traffic_density": C.level_code("traffic_density"),
    }
    for c in REG_FEATURES[9:]:
        feats[c] = F.col(c)
    return df.select(*[c for c in history.columns], *[
        e.cast("double").alias(f"f_{k}") for k, e in feats.items()])


def fit_standardizer(features: DataFrame, cols: list[str]) -> DataFrame:
    """Population mean and standard deviation per column, in long form."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = features.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                     F.col(f"s_{c}").alias("std")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def apply_standardizer(features: DataFrame, stats: DataFrame, cols: list[str],
                       out_prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / std, 0 when std is 0, NULL stays NULL. The stats table
    has one row per feature, so it is broadcast as one wide row."""
    wide = stats.groupBy().pivot("feature", cols).agg(
        F.first(F.struct("mean", "std")))
    df = join_small(features, wide.select(*[F.col(c).alias(f"_st_{c}") for c in cols]))
    out = []
    for c in cols:
        m, s = F.col(f"_st_{c}.mean"), F.col(f"_st_{c}.std")
        out.append(F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                   .when(s == 0, F.lit(0.0))
                   .otherwise((F.col(c) - m) / s).alias(f"{out_prefix}{c}"))
    return df.select(*[c for c in features.columns], *out)


def standardize(spark: SparkSession, tables_dir: str, stats_path: str | None = None) -> DataFrame:
    """z-scores of the 17 regression features with population statistics;
    the statistics are saved and the saved copy is what is applied."""
    inp = Inputs(spark, tables_dir)
    h = inp.history
    feats = regression_features(h, sorted_codes(h, "site_code"))
    fcols = [f"f_{c}" for c in REG_FEATURES]
    stats = fit_standardizer(feats, fcols)
    path = stats_path or f"{run_dir(spark, 'standardize')}/scaler_stats"
    stats.write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path)
    z = apply_standardizer(feats, saved, fcols, out_prefix="z_")
    return z.select("site_code", F.col("latitude").alias("latitude_raw"),
                    F.col("longitude").alias("longitude_raw"), "datetime",
                    *[F.col(f"z_f_{c}").alias(f"z_{c}") for c in REG_FEATURES])
