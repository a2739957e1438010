"""Forecasting each station's mean PM2.5 one hour ahead."""

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import HOUR_MS, epoch_ms
from airledger.operators.series import compute_hourly_means
from airledger.session import materialize

# A spike can't be foreseen, so training treats any rise as at most a doubling.
_MAX_LOG_RISE = math.log(2)
_MAX_FORECAST_STEP = math.log(100)


def _with_features(hours: DataFrame) -> tuple[DataFrame, list[str]]:
    """Describe each hour by earlier hours only, as log ratios to the hour just before it."""
    series = Window.partitionBy("sensor_id").orderBy("hour")

    def level(first: int, last: int):
        return F.coalesce(
            F.avg(F.log("val")).over(series.rangeBetween(first, last))
            - F.log("previous"),
            F.lit(0.0),
        )

    angle = F.col("hour") * (2 * math.pi / 24)
    features = {
        "hour_before": level(-2, -2),
        "recent_level": level(-6, -2),
        "usual_level": level(Window.unboundedPreceding, -1),
        "after_spike": F.least(level(-3, -2) + _MAX_LOG_RISE, F.lit(0.0)),
        **{
            f"{wave.__name__}_{cycles}": wave(angle * cycles)
            for wave in (F.sin, F.cos)
            for cycles in (1, 2)
        },
    }
    followed = hours.withColumn(
        "previous", F.max("val").over(series.rangeBetween(-1, -1))
    )
    return followed.withColumns(features), list(features)


def forecast_hours(rows: DataFrame, train_before: datetime) -> DataFrame:
    """Fit on the hours before a time, and forecast every later hour that follows an hour with a value.

    The model is a ridge regression of the hour's change on a logarithmic scale, so clean and polluted
    sites share it and no forecast is negative. ``training_mean`` is a baseline for comparison.
    """
    is_training = F.col("hour") * HOUR_MS < epoch_ms(train_before)
    described, features = _with_features(compute_hourly_means(rows))
    own_mean = F.avg(F.when(is_training, F.col("val"))).over(
        Window.partitionBy("sensor_id")
    )
    hours = materialize(described.withColumn("training_mean", own_mean))
    fleet_mean, examples = (
        hours.filter(is_training).agg(F.avg("val"), F.count("previous")).first()
    )

    followed = hours.filter("previous IS NOT NULL")
    step = F.lit(0.0)
    if examples > len(features):
        change = F.least(F.log(F.col("val") / F.col("previous")), F.lit(_MAX_LOG_RISE))
        training = VectorAssembler(inputCols=features, outputCol="features").transform(
            followed.filter(is_training)
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(
            training.withColumn("label", change)
        )
        step = sum(
            (
                float(weight) * F.col(name)
                for name, weight in zip(features, model.coefficients)
            ),
            model.intercept,
        )
    bounded_step = F.greatest(
        F.least(step, F.lit(_MAX_FORECAST_STEP)), F.lit(-_MAX_FORECAST_STEP)
    )
    return followed.filter(~is_training).select(
        "sensor_id",
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"),
        F.col("val").alias("actual"),
        "previous",
        (F.col("previous") * F.exp(bounded_step)).alias("forecast"),
        F.coalesce("training_mean", F.lit(fleet_mean)).alias("training_mean"),
    )
