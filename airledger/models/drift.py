"""Ranking of stations by PM2.5 drift relative to nearby sensors, adjusted for each station's weather."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import HOUR_MS, period_index
from airledger.operators.joins import join_lookup
from airledger.operators.neighbours import grid_cube_id, get_latest_sensor_positions
from airledger.operators.ordering import add_global_row_number
from airledger.operators.station_rows import measured_at_ms
from airledger.session import materialize

# Lower bounds on a station's noise estimate, as log ratios. Without peers, haze is indistinguishable
# from drift, so the floor for isolated stations matches the magnitude of haze.
_NOISE_FLOOR = 0.05
_ISOLATED_NOISE_FLOOR = 0.7

_MAD_TO_STDDEV = 1.4826
_WEATHER_RIDGE_PENALTY = 25.0
_HOURS_PER_DAY_PART = 3


def _hourly_excess(readings: DataFrame, area_m: float) -> DataFrame:
    """Compute each sensor's hourly weather and PM2.5 excess over its area, as a log ratio.

    Each sensor is mean-centred first, so the comparison doesn't jump when a neighbour with a different
    baseline stops reporting. The reference is the area median, which is robust to one faulty sensor, or
    the leave-one-out mean if the area has only a few sensors. Neither needs a pairwise join. A sensor's
    area is its grid cube plus the 26 adjacent cubes, so it includes neighbours across cube boundaries.
    """
    hourly = (
        readings.filter("pm25 > 0")
        .groupBy("sensor_id", period_index(measured_at_ms(), HOUR_MS).alias("hour"))
        .agg(
            F.expr("avg(ln(pm25)) AS level"),
            F.expr(
                "avg(if(humidity BETWEEN 0 AND 100, double(humidity), NULL)) AS humidity"
            ),
            F.expr(
                "avg(if(temperature BETWEEN -60 AND 140, double(temperature), NULL)) AS temperature"
            ),
        )
    )
    sensor_cubes = get_latest_sensor_positions(readings).select(
        "sensor_id", grid_cube_id(area_m).alias("area")
    )
    centred_level = F.col("level") - F.avg("level").over(
        Window.partitionBy("sensor_id")
    )
    with_cubes = materialize(
        hourly.join(sensor_cubes, "sensor_id", "left").withColumn(
            "swing", centred_level
        )
    )
    cube_offsets = F.lit(
        [(x << 42) + (y << 21) + z for x, y, z in product((-1, 0, 1), repeat=3)]
    )
    occupied_cubes = with_cubes.select("area").distinct()
    adjacency = occupied_cubes.withColumn("step", F.explode(cube_offsets)).selectExpr(
        "area", "area + step AS centre"
    )
    neighbourhoods = join_lookup(
        with_cubes,
        adjacency.join(occupied_cubes.toDF("centre"), "centre"),
        "area",
        spread_by="sensor_id",
    )
    area_stats = neighbourhoods.groupBy(F.col("centre").alias("area"), "hour").agg(
        F.sum("swing").alias("area_total"),
        F.percentile_approx("swing", 0.5, 1_000).alias("area_median"),
        (F.count("*") - 1).alias("peers"),
    )
    reference_sql = (
        "if(peers > 2, area_median, coalesce(try_divide(area_total - swing, peers), 0))"
    )
    with_stats = join_lookup(
        with_cubes, area_stats, ["area", "hour"], spread_by="sensor_id", how="left"
    ).fillna(0, ["peers"])
    return with_stats.selectExpr(
        "sensor_id",
        "hour",
        "humidity",
        "temperature",
        "peers",
        f"swing - {reference_sql} AS excess",
    )


def _with_residuals(hourly: DataFrame) -> DataFrame:
    """Add ``residual``: the excess not explained by a model fitted on the station's baseline (``is_normal``) hours.

    The model is the mean excess per time of day plus a ridge regression on humidity and temperature.
    """
    station_window = Window.partitionBy("sensor_id")
    day_part_window = Window.partitionBy(
        "sensor_id", F.floor(F.pmod("hour", F.lit(24)) / _HOURS_PER_DAY_PART)
    )

    def baseline_mean(value: Column, window=station_window) -> Column:
        return F.avg(F.when(F.col("is_normal"), value)).over(window)

    def subtract_baseline(name: str) -> Column:
        baseline = F.coalesce(
            baseline_mean(F.col(name), day_part_window), baseline_mean(F.col(name))
        )
        return F.coalesce(F.col(name) - baseline, F.lit(0.0))

    excess = F.col("excess")
    humidity = F.col("humidity")
    temperature = F.col("temperature")
    moments = {
        "hh": baseline_mean(humidity * humidity) + _WEATHER_RIDGE_PENALTY,
        "tt": baseline_mean(temperature * temperature) + _WEATHER_RIDGE_PENALTY,
        "ht": baseline_mean(humidity * temperature),
        "he": baseline_mean(humidity * excess),
        "te": baseline_mean(temperature * excess),
    }
    weather_effect = F.expr(
        "((he * tt - te * ht) * humidity + (te * hh - he * ht) * temperature) / (hh * tt - ht * ht)"
    )
    centred = hourly.withColumns(
        {
            name: subtract_baseline(name)
            for name in ("excess", "humidity", "temperature")
        }
    )
    return centred.withColumns(moments).withColumn("residual", excess - weather_effect)


def score_drift(
    readings: DataFrame,
    sensors: DataFrame,
    area_m: float = 20_000.0,
    min_hours: int = 36,
) -> DataFrame:
    """Return one row per registered station, ranked by drift score.

    The first half of a station's hours sets its baseline relative to its area. ``drift_pct`` is the median
    deviation from that baseline over the last quarter, and ``drift_score`` is the magnitude of that deviation
    in units of baseline noise. Stations with a ``peer_count`` of 0 are compared only with their own history.
    Stations with fewer than ``min_hours`` of PM2.5 data get an ``unscored_reason`` and a null score and rank.
    """
    time_rank = F.percent_rank().over(Window.partitionBy("sensor_id").orderBy("hour"))
    hourly = _hourly_excess(readings, area_m).withColumns(
        {"is_normal": time_rank <= 0.5, "is_recent": time_rank >= 0.75}
    )
    station_stats = (
        _with_residuals(hourly)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.max("peers").alias("peer_count"),
            F.expr("median(if(is_normal, abs(residual), NULL)) AS noise"),
            F.expr(
                "median(if(is_recent, residual, NULL)) - median(if(is_normal, residual, NULL)) AS shift"
            ),
            F.expr("100 * expm1(24 * regr_slope(residual, hour)) AS trend_pct_per_day"),
        )
    )
    noise_floor = F.when(F.col("peer_count") > 0, _NOISE_FLOOR).otherwise(
        _ISOLATED_NOISE_FLOOR
    )
    reason = F.when(F.col("hour_count") == 0, "no_pm25").when(
        F.col("hour_count") < min_hours, "too_few_hours"
    )
    scored = (
        sensors.join(station_stats, "sensor_id", "left")
        .fillna(0, ["hour_count", "peer_count"])
        .select(
            "station",
            "sensor_id",
            "hour_count",
            "peer_count",
            (100 * F.expm1("shift")).alias("drift_pct"),
            "trend_pct_per_day",
            (
                F.abs("shift")
                / F.greatest(_MAD_TO_STDDEV * F.col("noise"), noise_floor)
            ).alias("drift_score"),
            reason.alias("unscored_reason"),
        )
    )
    scored = materialize(scored)
    ranked = add_global_row_number(
        scored.filter("unscored_reason IS NULL"),
        [F.desc("drift_score"), "station"],
        "drift_rank",
    )
    unscored = scored.filter("unscored_reason IS NOT NULL").drop(
        "drift_pct", "trend_pct_per_day", "drift_score"
    )
    return ranked.unionByName(unscored, allowMissingColumns=True)
