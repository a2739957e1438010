"""Impute missing PM2.5 from the other particle sizes in the same row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import join_lookup
from airledger.session import materialize

# SQL expressions that each estimator scales by its fitted factor. The constant "level" yields the sensor's median.
_PREDICTORS = {
    "pm1": "if(pm1 > 0, double(pm1), NULL)",
    "pm10": "if(pm10 > 0, double(pm10), NULL)",
    "level": "1D",
}

# A sensor's factors are shrunk toward the fleet's unless it has many more training rows than this.
_PRIOR_ROWS = 2
_MEDIAN_ACCURACY = 200


def _median(expression: str, alias: str):
    return F.expr(
        f"percentile_approx({expression}, 0.5, {_MEDIAN_ACCURACY}) AS {alias}"
    )


def fit_pm25_model(train_df: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Fit per-sensor factors and weights, plus fleet-wide defaults for sensors without training data.

    A factor is the median ratio of PM2.5 to its predictor, which is robust to spikes. Predictors are weighted
    by inverse squared training error, so a stuck or miswired column is automatically down-weighted.
    """
    median_ratios = [
        _median(f"pm25 / {expr}", f"factor_{name}")
        for name, expr in _PREDICTORS.items()
    ]
    fleet_factors = {
        name: factor or 1.0
        for name, factor in train_df.agg(*median_ratios).first().asDict().items()
    }
    raw_factors_df = (
        train_df.groupBy("sensor_id")
        .agg(*median_ratios, F.count("*").alias("rows"))
        .fillna(fleet_factors)
    )
    sensor_weight = F.col("rows") ** 2 / (F.col("rows") ** 2 + _PRIOR_ROWS**2)
    shrunk_factors = {
        name: sensor_weight * F.col(name) + (1 - sensor_weight) * factor
        for name, factor in fleet_factors.items()
    }
    factors_df = materialize(
        raw_factors_df.withColumn("own_median", F.col("factor_level"))
        .withColumns(shrunk_factors)
        .drop("rows")
    )

    weight_aggs = (
        F.expr(
            f"pow(avg(least(abs(pm25 - factor_{name} * {expr}), own_median)) + 1 / count(*), -2) AS weight_{name}"
        )
        for name, expr in _PREDICTORS.items()
    )
    weights_df = (
        join_lookup(train_df, factors_df, "sensor_id", spread_by="measured_at")
        .groupBy("sensor_id")
        .agg(*weight_aggs)
    )
    defaults = dict(
        fleet_factors,
        own_median=fleet_factors["factor_level"],
        weight_pm1=1.0,
        weight_pm10=1.0,
        weight_level=0.0,
    )
    return materialize(factors_df.join(weights_df, "sensor_id")), defaults


def impute_pm25(readings: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Estimate PM2.5 for rows where it is missing, and for a holdout set of rows where it is known.

    Rows need a positive PM1 or PM10. ``baseline`` is the sensor's median, for comparison.
    """
    eligible_df = readings.filter("pm1 > 0 OR pm10 > 0").withColumn(
        "held_out", F.expr(f"coalesce(pm25 > 0 AND id % {holdout_divisor} = 0, false)")
    )
    model_df, defaults = fit_pm25_model(eligible_df.filter("pm25 > 0 AND NOT held_out"))
    scoring_df = join_lookup(
        eligible_df.filter("held_out OR pm25 IS NULL"),
        model_df,
        "sensor_id",
        "measured_at",
        how="left",
    )
    weighted_terms = (
        f"coalesce(weight_{name} * factor_{name} * {expr}, 0)"
        for name, expr in _PREDICTORS.items()
    )
    weights = (f"nvl2({expr}, weight_{name}, 0)" for name, expr in _PREDICTORS.items())
    estimate = f"({' + '.join(weighted_terms)}) / ({' + '.join(weights)})"
    return scoring_df.fillna(defaults).selectExpr(
        "sensor_id",
        "measured_at",
        "held_out",
        "pm25",
        f"{estimate} AS estimate",
        "own_median AS baseline",
    )
