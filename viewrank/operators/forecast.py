"""Forecast each video's views one hour ahead to anticipate upcoming top videos.

A single linear model for all videos predicts the change in ``ln(1 + views)`` since the video's
last stored hour, capturing mean reversion, daily seasonality and decay after a gap.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.sources.scratch import materialize

_KNOWN_COLUMNS = ("start_time", "video_id", "view_count", "level")
_RIDGE_PENALTY = 1e-3
# Task completion order affects the last digits of the fit, so round for reproducibility.
_WEIGHT_DIGITS = 6
_MAX_LOG_COUNT = math.log(2**63)


@dataclass(frozen=True)
class ViewModel:
    """Linear model that predicts the change in a video's log view count from history features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, history: DataFrame) -> "ViewModel":
        """Fit on :func:`build_history_features` output. If it is empty, predict no change."""
        if history.isEmpty():
            return cls(0.0, {})
        feature_cols = [name for name in history.columns if name not in _KNOWN_COLUMNS]
        train_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(history)
        train_df = train_df.withColumn("label", F.col("level") - F.col("last_level"))
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df)
        weights = [
            round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients
        ]
        return cls(
            round(model.intercept, _WEIGHT_DIGITS), dict(zip(feature_cols, weights))
        )

    def predicted_views(self) -> Column:
        """Return a finite, non-negative prediction for each :func:`build_history_features` row."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        log_views = sum(terms, F.col("last_level") + self.intercept)
        return F.expm1(
            F.least(F.greatest(log_views, F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
        )


def build_history_features(hourly: DataFrame) -> DataFrame:
    """Return each clock hour's count, log count (``level``) and per-video lag features.

    A video has at most one row per hour, so the time range bounds its window partition size.
    """
    hour = F.col("hour")
    df = hourly.filter(times.is_clock_hour()).withColumns(
        {
            "hour": times.to_window_index("start_time", times.HOUR),
            "level": F.log1p(F.greatest("view_count", F.lit(0))),
        }
    )
    window = Window.partitionBy("video_id").orderBy("hour")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_level = F.lag("level").over(window)
    last_hour = F.lag(hour).over(window)
    features = {
        "last_level": last_level,
        "level_an_hour_ago": F.when(last_hour == hour - 1, last_level),
        "recent_level": F.avg("level").over(window.rowsBetween(-3, -1)),
        "usual_level": F.avg("level").over(window.rowsBetween(-24, -1)),
        "overall_level": F.avg("level").over(preceding_window),
        "pull_of_yesterday": F.avg("level").over(window.rangeBetween(-24, -24))
        - last_level,
        "hours_of_last_day": F.count("*").over(window.rangeBetween(-24, -1)),
        "log_gap": F.log(hour - last_hour),
        "is_new": last_hour.isNull(),
        "rhythm_sine": F.sin(_hour_of_day_angle(hour))
        - F.sin(_hour_of_day_angle(last_hour)),
        "rhythm_cosine": F.cos(_hour_of_day_angle(hour))
        - F.cos(_hour_of_day_angle(last_hour)),
    }
    filled = (
        F.zeroifnull(value.cast("double")).alias(name)
        for name, value in features.items()
    )
    return df.select(*_KNOWN_COLUMNS, *filled)


def backtest(hourly: DataFrame, holdout: timedelta = times.DAY) -> DataFrame:
    """Predict the final ``holdout`` period using a model trained on all earlier clock hours."""
    history = materialize(build_history_features(hourly), "history")
    start_micros = F.unix_micros("start_time")
    latest_micros = history.agg(F.coalesce(F.max(start_micros), F.lit(0))).first()[0]
    is_holdout = start_micros > latest_micros - times.to_micros(holdout)
    predicted = ViewModel.fit(history.filter(~is_holdout)).predicted_views()
    return history.filter(is_holdout).select(
        "start_time", "video_id", "view_count", predicted.alias("predicted")
    )


def _hour_of_day_angle(hour: Column) -> Column:
    return hour % 24 * (math.tau / 24)
