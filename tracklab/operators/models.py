"""Popularity from all audio features together: least squares over the whole table.

Least squares needs only sums of products of the features and the label.  Spark sums
them in one aggregate, so the model is solved from one small row, whatever the size of
the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklab.functions.draws import md5_draw
from tracklab.functions.numbers import finite
from tracklab.schema import FEATURES

TEST_SHARE = 0.2
SEED = 42


def complete_tracks(deduped: DataFrame) -> DataFrame:
    """Tracks in which every audio feature is a number."""
    present = F.lit(True)
    for feature in FEATURES:
        present = present & finite(feature).isNotNull()
    return deduped.filter(present)


def split_name(label: str = "popularity", key: str = "track_id") -> Column:
    """'unlabelled' without a label; else 'test' or 'train' by a draw that depends on the key alone."""
    test = md5_draw(key, SEED) < TEST_SHARE * 2**32
    return F.when(F.col(label).isNull(), "unlabelled").when(test, "test").otherwise("train")


def fit_least_squares(rows: DataFrame, features: list[str], label: str) -> tuple[float, list[float]] | None:
    """The intercept and coefficients of ``features`` that fit ``label`` best; None without rows.

    Two aggregates: the means, and the sums of products around them, which stay
    exact where values are large and differ little.  If features depend on each other,
    the fit with the smallest coefficients (in standard deviations) is taken.
    """
    columns = [*features, label]
    means = rows.agg(F.count("*"), *[F.avg(F.col(c).cast("double")) for c in columns]).first()
    if not means[0]:
        return None
    off = [F.col(c).cast("double") - F.lit(m) for c, m in zip(columns, means[1:])]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.agg(*[F.avg(off[i] * off[j]) for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    scale = np.sqrt(np.diag(products))[:-1]
    # A constant feature can differ from its mean by rounding alone.
    varies = scale > 1e-12 * (1 + np.abs(np.array(means[1:-1])))
    scaled = products[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale[varies], scale[varies])
    coefficients = np.zeros(len(features))
    solution = np.linalg.lstsq(scaled, products[:-1, -1][varies] / scale[varies], rcond=1e-12)[0]
    coefficients[varies] = solution / scale[varies]
    return float(means[-1] - coefficients @ np.array(means[1:-1])), coefficients.tolist()


def linear_prediction(model: tuple[float, list[float]] | None, features: list[str]) -> Column:
    """The model's value for each row; NULL without a model."""
    if model is None:
        return F.lit(None).cast("double")
    intercept, coefficients = model
    return sum((F.lit(c) * F.col(f) for c, f in zip(coefficients, features)), F.lit(intercept))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """R squared and root mean squared error on the train and on the test rows."""
    squared = F.pow(F.col("popularity") - F.col("prediction"), 2)
    return (
        predictions.filter("split <> 'unlabelled'").groupBy("split")
        .agg(
            F.count("*").alias("n_tracks"),
            F.when(F.var_pop("popularity") > 0, 1 - F.avg(squared) / F.var_pop("popularity")).alias("r2"),
            F.sqrt(F.avg(squared)).alias("rmse"),
        )
    )
