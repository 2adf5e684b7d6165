"""Forecast each fish's sleep share one hour ahead using MLlib linear regression."""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lag, lit, when, zeroifnull

from statecourse.functions.arithmetic import clamp
from statecourse.functions.times import HOUR, floor_time
from statecourse.models.tasks import array_literal
from statecourse.operators.bands import with_band
from statecourse.operators.rows import where_not_null
from statecourse.operators.sleep import HOURS, fish_sleep_shares
from statecourse.protocol import FISH_ID, NIGHT, TIME
from statecourse.sources.scratch import materialise

# Pseudo-count, in hours, that shrinks a fish's mean deviation towards zero when it has little history.
_PRIOR_HOURS = 5
# Weight of the previous hour in the baseline forecast; the rest goes to the fish's historical mean in that light phase.
_PREVIOUS_WEIGHT = 0.25
# Number of training hours at which the regression and the baseline forecast are weighted equally.
_CREDIBILITY_HOURS = 200


def _mean_shares_by_hour(train_df: DataFrame) -> np.ndarray:
    """Return the mean share for each hour of the day, smoothed towards the global mean."""
    totals = np.zeros(len(HOURS))
    counts = np.zeros(len(HOURS))
    hourly_df = train_df.groupBy(F.hour("hour_start")).agg(F.sum("share"), F.count("*"))
    for hour, total, count in hourly_df.collect():
        totals[hour], counts[hour] = total, count
    return (totals + totals.sum() / max(counts.sum(), 1)) / (counts + 1)


def _with_lag_features(shares_df: DataFrame, hourly_means: np.ndarray) -> DataFrame:
    """Add ``features`` from each fish's earlier hours only, keeping the rows that directly follow a recorded hour.

    The features are the fish's deviations from the hourly mean share: in the previous hour, in earlier hours
    of the same light phase, and in those of the other phase. ``rule_of_thumb`` is an unfitted baseline forecast.
    """
    hour = F.hour("hour_start")
    enriched_df = with_band(shares_df, hour + 0.5).withColumn(
        "usual", array_literal(hourly_means)[hour]
    )
    enriched_df = enriched_df.withColumn("excess", col("share") - col("usual"))
    fish_window = Window.partitionBy(FISH_ID).orderBy("hour_start")
    history_window = fish_window.rowsBetween(Window.unboundedPreceding, -1)
    is_night = col("band") == NIGHT

    def mean_deviation(in_phase: Column) -> Column:
        deviation = when(in_phase, col("excess"))
        return zeroifnull(F.sum(deviation).over(history_window)) / (
            F.count(deviation).over(history_window) + _PRIOR_HOURS
        )

    def mean_share(in_phase: Column) -> Column:
        return coalesce(
            avg(when(in_phase, col("share"))).over(history_window),
            avg("share").over(history_window),
        )

    phase_mean = when(is_night, mean_share(is_night)).otherwise(mean_share(~is_night))
    lag_deviation = lag("excess").over(fish_window)
    features = when(
        is_night,
        array(lag_deviation, mean_deviation(is_night), mean_deviation(~is_night)),
    ).otherwise(
        array(lag_deviation, mean_deviation(~is_night), mean_deviation(is_night))
    )
    features_df = enriched_df.withColumns(
        {
            "follows": lag("hour_start").over(fish_window) + lit(HOUR)
            == col("hour_start"),
            "previous_share": lag("share").over(fish_window),
            "features": features,
            "rule_of_thumb": _PREVIOUS_WEIGHT * lag("share").over(fish_window)
            + (1 - _PREVIOUS_WEIGHT) * phase_mean,
        }
    )
    return features_df.filter("follows").withColumn(
        "features", array_to_vector("features")
    )


def forecast_sleep_shares(samples: DataFrame, train_before: date) -> DataFrame:
    """Return the ``predicted_share`` of every fish-hour from ``train_before`` onwards that follows a recorded hour.

    The model is trained on the hours before that date, and a forecast uses no data from its own hour or
    later. With less training data, more weight goes to the baseline: a fixed blend of the previous
    hour's share and the fish's historical mean.
    """
    hour_start = floor_time(TIME, HOUR).alias("hour_start")
    shares_df = materialise(
        fish_sleep_shares(where_not_null(samples, TIME), [hour_start])
    )
    is_train = col("hour_start") < lit(train_before.isoformat()).cast("timestamp_ntz")
    features_df = _with_lag_features(
        shares_df, _mean_shares_by_hour(shares_df.filter(is_train))
    )
    train_df = materialise(features_df.filter(is_train).select("features", "excess"))
    forecast_df = features_df.filter(~is_train)
    predicted = col("rule_of_thumb")
    if n_hours := train_df.count():
        forecast_df = (
            LinearRegression(labelCol="excess", regParam=0.01)
            .fit(train_df)
            .transform(forecast_df)
        )
        predicted += (
            (col("usual") + col("prediction") - predicted)
            * n_hours
            / (n_hours + _CREDIBILITY_HOURS)
        )
    return forecast_df.select(
        FISH_ID,
        "hour_start",
        "previous_share",
        col("share").alias("actual_share"),
        clamp(predicted, 0.0, 1.0).alias("predicted_share"),
    )
