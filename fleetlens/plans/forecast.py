"""Will a hub run empty next hour? A logistic model over hourly utilization.

Each (hub, hour) row of the utilization mart becomes one example:

* features - the hour's empty share, mean, minimum and maximum availability,
  renting share, fill ratio against declared capacity, the hub's mean empty
  share over all its earlier hours, and the hour of day (as sine and cosine);
* label - whether the hub runs empty in the following hour: more than
  ``empty_share_above`` of that hour's polls (by default any poll) show no
  vehicle. Rows whose next hour is unobserved have no label.

The model (Spark ML ``LogisticRegression``) is fitted on labelled rows whose
hour lies before the ``train_fraction`` quantile of hours, so the later hours
are held out; every row gets a probability and a 0.5-threshold prediction.
Training and scoring are distributed; only the fitted coefficients reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import wallclock_seconds

EMPTY_SHARE_ABOVE = 0.0
"""An hour whose empty share exceeds this counts as an hour in which the hub ran empty."""
TRAIN_FRACTION = 0.7
"""Share of the hours, earliest first, used for fitting."""

FEATURES = ("empty_share", "avg_bikes", "min_bikes", "max_bikes", "renting_share",
            "fill_ratio", "past_empty_share", "hod_sin", "hod_cos")


def forecast_examples(utilization: DataFrame, stations: DataFrame,
                      empty_share_above: float = EMPTY_SHARE_ABOVE) -> DataFrame:
    """One example per (hub, hour) with features, next-hour label and hour key."""
    util = utilization.where(F.col("station_id").isNotNull() & F.col("hour").isNotNull())
    hour_no = (wallclock_seconds("hour") / F.lit(3600)).cast("bigint")
    current = util.withColumn("_hour_no", hour_no)
    following = current.select(
        "station_id", (F.col("_hour_no") - 1).alias("_hour_no"),
        (F.col("empty_share") > F.lit(empty_share_above)).cast("double").alias("label"))
    earlier = (Window.partitionBy("station_id").orderBy("_hour_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    capacity = stations.select("station_id", "capacity")
    angle = F.hour("hour") * F.lit(2 * math.pi / 24)
    return (current
            .join(following, ["station_id", "_hour_no"], "left")
            .join(capacity, "station_id", "left")
            .select("station_id", "hour", "_hour_no", "label",
                    F.col("empty_share"),
                    F.coalesce(F.col("avg_bikes_available"), F.lit(0.0)).alias("avg_bikes"),
                    F.coalesce(F.col("min_bikes_available"), F.lit(0)).cast("double")
                    .alias("min_bikes"),
                    F.coalesce(F.col("max_bikes_available"), F.lit(0)).cast("double")
                    .alias("max_bikes"),
                    F.col("renting_share"),
                    F.coalesce(F.try_divide(F.col("avg_bikes_available"),
                                            F.col("capacity").cast("double")), F.lit(0.0))
                    .alias("fill_ratio"),
                    F.sin(angle).alias("hod_sin"), F.cos(angle).alias("hod_cos"))
            .withColumn("past_empty_share",
                        F.coalesce(F.avg("empty_share").over(earlier), F.col("empty_share"))))


def station_empty_forecast(utilization: DataFrame, stations: DataFrame,
                           empty_share_above: float = EMPTY_SHARE_ABOVE,
                           train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Per hub and hour: probability of an empty next hour, prediction, and the outcome.

    Columns: station_id, hour, p_empty_next_hour, predicted_empty,
    empty_next_hour (null when the next hour is unobserved), in_training.
    """
    examples = forecast_examples(utilization, stations, empty_share_above)
    cutoff = examples.agg(F.percentile(F.col("_hour_no"), train_fraction)).scalar()
    examples = examples.withColumn("in_training",
                                   F.col("label").isNotNull() & (F.col("_hour_no") < cutoff))
    training = examples.where(F.col("in_training"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=50),
    ]).fit(training)
    scored = model.transform(examples)
    p = vector_to_array("probability")[1]
    return scored.select("station_id", "hour", p.alias("p_empty_next_hour"),
                         (p >= F.lit(0.5)).alias("predicted_empty"),
                         (F.col("label") == F.lit(1.0)).alias("empty_next_hour"),
                         "in_training")
