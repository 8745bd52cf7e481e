"""How audio features relate to popularity: correlation, regression, scatter data.

All nine features are measured in one aggregate over one scan.  For each
feature the pairs are the rows where both the feature and popularity are
neither NULL nor NaN (complete pairs per feature).  The moments come from
Spark's ``regr_*`` aggregates, which use a numerically stable update and
merge partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.functions.numbers import finite
from tracklab.operators.profiling import bernoulli_sample
from tracklab.schema import FEATURES

LABEL = "popularity"
SCATTER_FRACTION = 0.05
SCATTER_SEED = 42
TREND_STEPS = 100


def _moments(x: Column, y: Column, prefix: str) -> list[Column]:
    return [
        F.regr_count(y, x).alias(f"{prefix}n"),
        F.regr_sxx(y, x).alias(f"{prefix}sxx"),
        F.regr_syy(y, x).alias(f"{prefix}syy"),
        F.regr_sxy(y, x).alias(f"{prefix}sxy"),
        F.regr_avgx(y, x).alias(f"{prefix}ax"),
        F.regr_avgy(y, x).alias(f"{prefix}ay"),
    ]


def feature_moments(
    df: DataFrame, features: list[str] | None = None, label: str = LABEL, group_by: list[str] | None = None
) -> DataFrame:
    """One row per (group and) present feature: n, avg x, avg y, Sxx, Syy, Sxy.

    Absent feature columns are skipped.  The wide aggregate is reshaped with
    ``inline``, keeping it to a single pass over the input.
    """
    features = [f for f in (features or FEATURES) if f in df.columns]
    y = finite(label)
    aggs = []
    for i, f in enumerate(features):
        aggs += _moments(finite(f), y, f"m{i}_")
    group_by = group_by or []
    wide = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    structs = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"m{i}_n").cast("bigint").alias("n"),
                F.col(f"m{i}_sxx").alias("sxx"),
                F.col(f"m{i}_syy").alias("syy"),
                F.col(f"m{i}_sxy").alias("sxy"),
                F.col(f"m{i}_ax").alias("avg_x"),
                F.col(f"m{i}_ay").alias("avg_y"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(*group_by, F.inline(structs))


def _valid(m: DataFrame | None = None) -> Column:
    return (F.col("n") >= 2) & (F.col("sxx") > 0)


def pearson_from_moments(moments: DataFrame) -> DataFrame:
    """Pearson correlation; NULL with fewer than two pairs or zero variance."""
    corr = F.when(
        _valid() & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    )
    return moments.withColumn("pearson_corr", corr)


def feature_correlations(cleaned: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per feature: Pearson correlation with popularity, strongest first."""
    return (
        pearson_from_moments(feature_moments(cleaned, features))
        .select("feature", "pearson_corr")
        .orderBy(F.abs("pearson_corr").desc_nulls_last(), "feature")
    )


def regressions_from_moments(moments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Least-squares slope, intercept and training R^2 from the moments.

    R^2 is 1 - SSres/SStot, which equals Sxy^2 / (Sxx * Syy); a constant
    label is fitted exactly, so its R^2 is 1.
    """
    ok = _valid()
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    intercept = F.when(ok, F.col("avg_y") - slope * F.col("avg_x"))
    r2 = F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).when(
        ok, F.lit(1.0)
    )
    return moments.select(*(keep or []), "feature", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def feature_regressions(cleaned: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Nine separate one-variable fits of popularity on each feature, best R^2 first."""
    return regressions_from_moments(feature_moments(cleaned, features)).orderBy(
        F.col("r2").desc_nulls_last(), "feature"
    )


def correlations_by_genre(cleaned: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Pearson correlation per normalised genre and feature, with the pair count."""
    genre = F.lower(F.btrim(F.col("track_genre"), F.lit(" ")))
    rows = cleaned.withColumn("genre", genre).filter(F.col("genre").isNotNull() & (F.col("genre") != ""))
    moments = feature_moments(rows, features, group_by=["genre"])
    return pearson_from_moments(moments).select(
        "genre", "feature", F.col("n").alias("n_pairs"), "pearson_corr"
    )


def regressions_by_genre(cleaned: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One-variable least-squares fit of popularity on each feature within each normalised genre."""
    genre = F.lower(F.btrim(F.col("track_genre"), F.lit(" ")))
    rows = cleaned.withColumn("genre", genre).filter(F.col("genre").isNotNull() & (F.col("genre") != ""))
    moments = feature_moments(rows, features, group_by=["genre"])
    fits = regressions_from_moments(moments, keep=["genre", "n"])
    return fits.select("genre", "feature", F.col("n").alias("n_pairs"), "slope", "intercept", "r2")


def scatter_points(
    cleaned: DataFrame,
    features: list[str] | None = None,
    fraction: float = SCATTER_FRACTION,
    seed: int = SCATTER_SEED,
) -> DataFrame:
    """Long-form (feature, x, y) points of a repeatable sample, complete pairs only."""
    features = [f for f in (features or FEATURES) if f in cleaned.columns]
    sample = bernoulli_sample(cleaned, fraction, seed)
    points = F.array(
        *[F.struct(F.lit(f).alias("feature"), finite(f).alias("x"), finite(LABEL).alias("y")) for f in features]
    )
    return sample.select(F.inline(points)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def trend_lines(points: DataFrame, steps: int = TREND_STEPS) -> DataFrame:
    """Per feature, a least-squares line over its points at evenly spaced x.

    Fitted per feature with grouped ``regr_*`` aggregates; a feature with
    fewer than two points or a constant x gives no rows.
    """
    fits = (
        points.groupBy("feature")
        .agg(
            F.regr_count("y", "x").alias("n"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_avgx("y", "x").alias("avg_x"),
            F.regr_avgy("y", "x").alias("avg_y"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
        )
        .filter((F.col("n") >= 2) & (F.col("sxx") > 0))
        .withColumn("slope", F.col("sxy") / F.col("sxx"))
        .withColumn("intercept", F.col("avg_y") - F.col("slope") * F.col("avg_x"))
    )
    last = steps - 1
    return (
        fits.select("feature", "slope", "intercept", "x_min", "x_max", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("step"))
        .withColumn("x", F.col("x_min") + F.col("step") * (F.col("x_max") - F.col("x_min")) / F.lit(float(last)))
        .select(
            "feature",
            "slope",
            "intercept",
            F.col("step").cast("int").alias("step"),
            "x",
            (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"),
        )
    )


def approx_quantiles(cleaned: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles per column, NULL and NaN excluded.

    ``percentile_approx`` keeps a bounded sketch per column, merged partially
    before the single-row result; one scan serves every column.
    """
    present = [c for c in columns if c in cleaned.columns]
    aggs = []
    for i, c in enumerate(present):
        v = finite(c)
        aggs += [
            F.count(v).alias(f"q{i}_n"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}_q"),
        ]
    wide = cleaned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"q{i}_n").cast("bigint").alias("n"),
                F.col(f"q{i}_q")[0].alias("q25"),
                F.col(f"q{i}_q")[1].alias("q50"),
                F.col(f"q{i}_q")[2].alias("q75"),
            )
            for i, c in enumerate(present)
        ]
    )
    return wide.select(F.inline(rows)).filter(F.col("n") > 0)
