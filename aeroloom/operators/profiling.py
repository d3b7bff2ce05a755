"""Profiling of the wide history: missing values, histograms, correlations,
and the geographic midpoint of the sites.

Each profile is one pass of partial aggregates, combined map-side, so the
cost is a scan plus a shuffle of one small buffer per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroloom.functions.columns import is_missing, level_code
from aeroloom.session import ensure_checkpoint_dir


def numeric_profile_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Profiled columns as doubles: times as epoch seconds, traffic levels as
    their ordinal codes."""
    types = dict(df.dtypes)
    out = {}
    for c in columns:
        if c in ("traffic_flow", "traffic_density"):
            out[c] = level_code(c).cast("double")
        elif types[c] in ("timestamp", "timestamp_ntz"):
            out[c] = F.unix_micros(F.col(c).cast("timestamp")).cast("double") / 1e6
        else:
            out[c] = F.col(c).cast("double")
    return out


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column, with the
    row count, optionally per group, in long form."""
    types = dict(df.dtypes)
    cols = list(df.columns)
    aggs = [F.count_if(is_missing(c, types[c])).alias(f"_m_{c}") for c in cols]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    long = wide.unpivot([*by, "n_rows"], [f"_m_{c}" for c in cols], "column", "n_missing") \
        .withColumn("column", F.substring("column", 4, 1000))
    return long.select(*by, "column", F.col("n_missing").cast("long"),
                       F.col("n_rows").cast("long"))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column between its min and max.

    A constant column is widened by 0.5 on both sides. Bins are closed below
    and open above except the last, which includes the max; a value is
    moved to the neighbouring bin when rounding of the bin index disagrees
    with the edges. Empty bins have count 0; columns without values give
    no rows.
    """
    exprs = numeric_profile_columns(df, columns)
    long = (df.select(*[e.alias(c) for c, e in exprs.items()])
            .unpivot([], list(exprs), "column", "value")
            .filter(F.col("value").isNotNull() & ~F.isnan("value")))
    ranges = (long.groupBy("column")
              .agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
              .select("column",
                      F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5)
                      .otherwise(F.col("lo0")).alias("lo"),
                      F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5)
                      .otherwise(F.col("hi0")).alias("hi")))
    nb = float(bins)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("hi")).otherwise(
            F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / nb)

    # ranges holds one row per profiled column, so broadcasting it is bounded.
    binned = long.join(F.broadcast(ranges), "column")
    raw = F.floor((F.col("value") - F.col("lo")) * nb / (F.col("hi") - F.col("lo"))).cast("int")
    b0 = F.least(raw, F.lit(bins - 1))
    b1 = F.when(F.col("value") < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins - 1) & (F.col("value") >= edge(b1 + 1)), b1 + 1).otherwise(b1)
    counts = (binned.withColumn("bin", F.greatest(F.least(b2, F.lit(bins - 1)), F.lit(0)))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = (grid.join(counts, ["column", "bin"], "left")
           .select("column", F.col("bin").cast("int"),
                   edge(F.col("bin")).alias("lower"),
                   edge(F.col("bin") + 1).alias("upper"),
                   F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    return out


def correlations(df: DataFrame, xs: Sequence[str], ys: Sequence[str] | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """Pearson r and pairwise-complete count for column pairs, in long form.

    With ``ys`` omitted, every ordered pair of ``xs`` including x = y. r is
    NULL when fewer than two rows have both values or either side is
    constant over them.

    Rows are grouped by their pattern of missing values, which has few
    distinct values, and one pass sums n, x, x^2 and x*y (of values centred
    on the column means, for numerical stability) plus min and max per
    pattern. Within a pattern "both present" is the same for every row, so
    a pair's pairwise-complete sums are the sums over the patterns holding
    both columns: a small second aggregation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    square = ys is None
    ys = list(xs) if square else list(ys)
    cols = list(dict.fromkeys([*xs, *ys]))
    exprs = numeric_profile_columns(df, cols)
    src = df.select(*by, *[F.when(~F.isnan(e), e).alias(c) for c, e in exprs.items()])
    # One row of column means (bounded by the column count) to centre on.
    means = src.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    centred = src.select(*by, *[(F.col(c) - F.lit(float(means[c] or 0.0))).alias(c)
                                for c in cols])
    idx = {c: i for i, c in enumerate(cols)}
    mask = sum((F.when(F.col(c).isNotNull(), F.lit(1 << idx[c])).otherwise(F.lit(0))
                for c in cols), F.lit(0)).cast("long")
    if square:
        pairs = list(combinations_with_replacement(xs, 2))
    else:
        pairs = [(x, y) for x in xs for y in ys]
    prod_pairs = sorted({tuple(sorted((a, b), key=idx.get)) for a, b in pairs if a != b},
                        key=lambda p: (idx[p[0]], idx[p[1]]))
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(0.0))
        aggs += [F.sum(v).alias(f"s_{c}"), F.sum(v * v).alias(f"q_{c}"),
                 F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    for a, b in prod_pairs:
        aggs.append(F.sum(F.coalesce(F.col(a) * F.col(b), F.lit(0.0))).alias(f"p_{a}__{b}"))
    # Small, and read three times below.
    groups = centred.withColumn("_mask", mask).groupBy(*by, "_mask").agg(*aggs).checkpoint()
    keys = [*by, "_mask"]
    col_stats = groups.select(*keys, "n", F.explode(F.array(*[F.struct(
        F.lit(c).alias("c"), F.lit(idx[c]).alias("i"), F.col(f"s_{c}").alias("s"),
        F.col(f"q_{c}").alias("q"), F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"))
        for c in cols])).alias("t")).select(*keys, "n", "t.*") \
        .filter(F.expr("(shiftright(_mask, i) & 1) = 1"))
    prods = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                      F.col(f"p_{a}__{b}").alias("p")) for a, b in prod_pairs]
    prods += [F.struct(F.lit(c).alias("a"), F.lit(c).alias("b"), F.col(f"q_{c}").alias("p"))
              for c in cols]
    pair_stats = groups.select(*keys, F.explode(F.array(*prods)).alias("t")).select(
        *keys, "t.*")
    ordered = list(pairs) + ([(b, a) for a, b in pairs if a != b] if square else [])
    wanted = df.sparkSession.createDataFrame(
        [(x, y, *sorted((x, y), key=idx.get)) for x, y in ordered], "x string, y string, "
        "a string, b string")
    sx = col_stats.select(*keys, "n", F.col("c").alias("x"), F.col("s").alias("sx"),
                          F.col("q").alias("sxx"), F.col("lo").alias("lox"),
                          F.col("hi").alias("hix"))
    sy = col_stats.select(*keys, F.col("c").alias("y"), F.col("s").alias("sy"),
                          F.col("q").alias("syy"), F.col("lo").alias("loy"),
                          F.col("hi").alias("hiy"))
    # The pattern table has one row per group and pattern of missing values
    # and ``wanted`` one row per column pair, so these joins are small.
    long = (sx.join(F.broadcast(wanted), "x").join(sy, [*keys, "y"])
            .join(pair_stats.withColumnRenamed("p", "sxy"), [*keys, "a", "b"]))
    per = long.groupBy(*by, "x", "y").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("lox").alias("lox"), F.max("hix").alias("hix"),
        F.min("loy").alias("loy"), F.max("hiy").alias("hiy"))
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    defined = (F.col("n") >= 2) & (F.col("hix") > F.col("lox")) & (F.col("hiy") > F.col("loy"))
    r = F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(
        F.least(F.greatest(F.try_divide(cov, F.sqrt(vx * vy)), F.lit(-1.0)), F.lit(1.0)))
    out = per.select(*by, "x", "y", F.when(defined, r).alias("r"),
                     F.col("n").cast("long").alias("n"))
    # Pairs whose columns are never both present still get a row, with n 0.
    pairs_df = wanted.select("x", "y")
    if by:
        full = groups.select(*by).distinct().withColumn("_one", F.lit(0)).join(
            F.broadcast(pairs_df.withColumn("_one", F.lit(0))), "_one").drop("_one")
    else:
        full = pairs_df
    return (full.join(out, [*by, "x", "y"], "left")
            .select(*by, "x", "y", "r", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def geographic_midpoint(sites: DataFrame) -> DataFrame:
    """Mean of the sites' unit vectors, back to latitude and longitude."""
    located = sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    phi, lam = F.radians("latitude"), F.radians("longitude")
    agg = located.agg(F.avg(F.cos(phi) * F.cos(lam)).alias("x"),
                      F.avg(F.cos(phi) * F.sin(lam)).alias("y"),
                      F.avg(F.sin(phi)).alias("z"),
                      F.count(F.lit(1)).alias("n_sites"))
    return agg.select(
        F.degrees(F.atan2("z", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")))
                  ).alias("latitude"),
        F.degrees(F.atan2("y", "x")).alias("longitude"),
        F.col("n_sites").cast("long"))
