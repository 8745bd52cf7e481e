"""Jobs that learn from the audio features of all tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.operators import models
from tracklab.operators.cleaning import clean_tracks, dedup_tracks
from tracklab.operators.neighbours import nearest_neighbours
from tracklab.operators.sound_groups import sound_groups
from tracklab.plans.outputs import Outputs
from tracklab.schema import FEATURES
from tracklab.sources.intermediate import saved
from tracklab.sources.tables import read_track_rows

COEFFICIENTS = "term string, coefficient double"


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_tracks(read_track_rows(spark, data_dir)).select("track_id", "row_id", "popularity", *FEATURES)
    return saved(models.complete_tracks(dedup_tracks(cleaned)), "complete-tracks")


def popularity_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity from all nine audio features, for tracks without one too.

    Writes the coefficients, the errors on train and test tracks, and the predictions,
    which it returns.
    """
    out = Outputs(spark, "popularity_model")
    tracks = _tracks(spark, data_dir).withColumn("split", models.split_name())
    model = models.fit_least_squares(tracks.filter("split = 'train'"), FEATURES, "popularity")
    terms = [] if model is None else [("intercept", model[0]), *zip(FEATURES, model[1])]
    out.parquet("coefficients", spark.createDataFrame(terms, COEFFICIENTS), max_files=1)
    prediction = models.linear_prediction(model, FEATURES).alias("prediction")
    predictions = out.parquet("predictions", tracks.select("track_id", "split", "popularity", prediction))
    out.parquet("errors", models.prediction_errors(predictions), max_files=1)
    return predictions


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tracks that sound most like each track."""
    return nearest_neighbours(_tracks(spark, data_dir), "track_id", FEATURES, 10).withColumnRenamed("neighbour", "similar_id")


def sound_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all tracks into eight groups that sound alike.

    Writes the group of every track, which it returns, and each group's size and mean features.
    """
    out = Outputs(spark, "sound_groups")
    tracks = _tracks(spark, data_dir)
    groups = out.parquet("groups", sound_groups(tracks, "track_id", FEATURES))
    means = tracks.join(groups, "track_id").groupBy("group").agg(F.count("*").alias("n_tracks"), *[F.avg(f).alias(f) for f in FEATURES])
    out.parquet("profiles", means, max_files=1)
    return groups
