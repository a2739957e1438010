"""Find neighbouring stations, cluster them into sites and compare their readings.

Candidate pairs come from a 3D grid index over the globe, so only sensors in the same or adjacent cubes are compared.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import (
    AXES,
    to_cartesian,
    chord_length_m,
    haversine_distance_m,
)
from airledger.functions.lists import dense_list
from airledger.operators.graph import connected_components
from airledger.operators.joins import join_lookup
from airledger.operators.series import compute_hourly_means
from airledger.session import materialize

NEIGHBOUR_RADIUS_M = 1_000.0
MIN_SHARED_HOURS = 24

_SHARD_SIZE = 64
_HOURS_PER_WEEK = 168


def get_latest_sensor_positions(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest valid position, in degrees and as Cartesian ``x``, ``y`` and ``z``."""
    valid_df = readings.filter(
        "latitude != 0 AND longitude != 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    latest_coords = (
        F.max_by(name, "measured_at").cast("double").alias(name)
        for name in ("latitude", "longitude")
    )
    return (
        valid_df.groupBy("sensor_id")
        .agg(*latest_coords)
        .withColumns(to_cartesian(F.col("latitude"), F.col("longitude")))
    )


def grid_cube_id(side_m: float, shift_m: tuple[float, ...] = (0.0, 0.0, 0.0)) -> Column:
    """Return the id of the grid cube containing the shifted position. ``side_m`` must be at least 7 metres."""
    x, y, z = (
        f"floor(({axis} + {shift!r}D) / {side_m!r}D)"
        for axis, shift in zip(AXES, shift_m)
    )
    return F.expr(f"shiftleft({x}, 42) + shiftleft({y}, 21) + {z}")


def _join_on_cube(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Join on ``cube``, sharding the members of dense cubes across tasks to avoid skew."""
    shard_counts = members.groupBy("cube").agg(
        F.ceil(F.count("*") / _SHARD_SIZE).alias("shards")
    )
    sharded_members = members.join(shard_counts, "cube").withColumn(
        "shard", F.pmod(F.xxhash64(*members.columns), F.col("shards"))
    )
    replicated_probes = probes.join(shard_counts, "cube").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    # The join's output is far larger than its input, so fix the partition count to stop AQE coalescing small partitions.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["cube", "shard"]
    left, right = (
        df.drop("shards").repartition(num_partitions, *join_keys)
        for df in (replicated_probes, sharded_members)
    )
    return left.join(right, join_keys).drop("shard")


def _find_candidate_pairs(
    probes: DataFrame, members: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each probe once with every member (as ``other``) within ``radius_m`` on each axis, plus some false positives."""
    corner_cubes = F.array(
        *(
            grid_cube_id(2 * radius_m, shift)
            for shift in product((-radius_m, radius_m), repeat=3)
        )
    )
    indexed_members = members.select(
        grid_cube_id(2 * radius_m).alias("cube"), F.struct("*").alias("other")
    )
    return _join_on_cube(
        probes.withColumn("cube", F.explode(F.array_distinct(corner_cubes))),
        indexed_members,
    ).drop("cube")


def find_neighbour_pairs(
    positions: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Return the sensor pairs (``sensor_a`` < ``sensor_b``) within the radius, with their ``distance_m``."""
    distance = haversine_distance_m(
        F.col("latitude"),
        F.col("longitude"),
        F.col("other.latitude"),
        F.col("other.longitude"),
    )
    pairs_df = _find_candidate_pairs(positions, positions, radius_m).filter(
        "sensor_id < other.sensor_id"
    )
    distances_df = pairs_df.select("sensor_id", "other.sensor_id", distance).toDF(
        "sensor_a", "sensor_b", "distance_m"
    )
    return distances_df.filter(F.col("distance_m") <= radius_m)


def compare_neighbours(
    readings: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    min_hours: int = MIN_SHARED_HOURS,
) -> DataFrame:
    """Compare the hourly PM2.5 means of neighbours with at least ``min_hours`` overlapping hours.

    Hourly values are packed into one array per sensor and week, so each pair shuffles one row per week instead of 168.
    """
    hour = F.col("hour")
    vals = dense_list(
        F.pmod(hour, F.lit(_HOURS_PER_WEEK)) + 1, F.col("val"), F.lit(_HOURS_PER_WEEK)
    )
    by_week = compute_hourly_means(readings).groupBy(
        "sensor_id", F.floor(hour / _HOURS_PER_WEEK).alias("week")
    )
    weekly_df = materialize(
        by_week.agg(vals.alias("vals"), F.count("*").alias("hours"))
    )
    active_sensors = (
        weekly_df.groupBy("sensor_id")
        .agg(F.sum("hours").alias("hours"))
        .filter(F.col("hours") >= min_hours)
    )
    positions = materialize(
        get_latest_sensor_positions(readings).join(
            active_sensors, "sensor_id", "left_semi"
        )
    )
    series_df = weekly_df.select("sensor_id", "week", "vals")
    shared_hours_df = (
        find_neighbour_pairs(positions, radius_m)
        .join(series_df.toDF("sensor_a", "week", "a"), "sensor_a")
        .join(series_df.toDF("sensor_b", "week", "b"), ["sensor_b", "week"])
        .select(
            "sensor_a",
            "sensor_b",
            "distance_m",
            "b",
            F.posexplode("a").alias("hour", "val_a"),
        )
        .withColumn("val_b", F.col("b")[hour])
        .filter("val_a IS NOT NULL AND val_b IS NOT NULL")
    )
    difference = F.col("val_a") - F.col("val_b")
    pair_stats_df = shared_hours_df.groupBy("sensor_a", "sensor_b", "distance_m").agg(
        F.count("*").alias("shared_hours"),
        F.avg("val_a").alias("mean_a"),
        F.avg("val_b").alias("mean_b"),
        F.sqrt(F.avg(difference * difference)).alias("rms_difference"),
    )
    return pair_stats_df.filter(F.col("shared_hours") >= min_hours)


def _squared_length(axis_template: str) -> Column:
    return F.expr(" + ".join(f"pow({axis_template.format(axis)}, 2)" for axis in AXES))


def cluster_sites(
    readings: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Cluster transitively connected neighbours into sites, and count each sensor's neighbours.

    Sensors are bucketed into cells small enough that all members of a cell are neighbours. A cell entirely within
    the radius of a location is counted in bulk, which avoids pairwise comparisons in dense areas; only partially
    covered cells are expanded into their members. Sites are the connected components of the cell graph.
    """
    chord_m = chord_length_m(radius_m)
    cell_side = 0.999 * chord_m / math.sqrt(3)
    sensors = materialize(
        get_latest_sensor_positions(readings).select(
            "sensor_id", *AXES, grid_cube_id(cell_side).alias("cell")
        )
    )
    location_keys = [*AXES, "cell"]
    locations = sensors.groupBy(location_keys).agg(F.count("*").alias("weight"))
    cells = sensors.groupBy("cell").agg(
        F.count("*").alias("weight"),
        *(((F.max(axis) + F.min(axis)) / 2).alias(axis) for axis in AXES),
        *(((F.max(axis) - F.min(axis)) / 2).alias(f"half_{axis}") for axis in AXES),
    )

    min_dist_sq = _squared_length("greatest(abs({0} - other.{0}) - other.half_{0}, 0)")
    max_dist_sq = _squared_length("abs({0} - other.{0}) + other.half_{0}")
    overlapping_cells = materialize(
        _find_candidate_pairs(locations.drop("weight"), cells, chord_m + cell_side / 2)
        .filter(min_dist_sq <= chord_m**2)
        .select(
            *location_keys,
            F.col("other.cell").alias("cube"),
            "other.weight",
            (max_dist_sq <= chord_m**2).alias("is_whole"),
        )
    )
    members = locations.select(
        F.col("cell").alias("cube"), F.struct(*AXES).alias("other"), "weight"
    )
    boundary_pairs = _join_on_cube(
        overlapping_cells.filter("NOT is_whole").drop("weight"), members
    )
    neighbour_cells = materialize(
        boundary_pairs.filter(_squared_length("{0} - other.{0}") <= chord_m**2)
        .drop("other")
        .unionByName(overlapping_cells.filter("is_whole"))
        .groupBy(*location_keys, "cube")
        .agg(F.sum("weight").alias("weight"))
    )

    components = connected_components(
        neighbour_cells.select("cell", "cube").toDF("a", "b")
    ).toDF("cell", "component")
    labelled_df = join_lookup(
        sensors, components, "cell", spread_by="sensor_id", how="left"
    )
    labelled_df = labelled_df.withColumn("component", F.coalesce("component", "cell"))
    sites = labelled_df.groupBy("component").agg(
        F.min("sensor_id").alias("site_id"), F.count("*").alias("site_size")
    )
    neighbour_counts = neighbour_cells.groupBy(location_keys).agg(
        (F.sum("weight") - 1).alias("neighbour_count")
    )
    enriched_df = join_lookup(
        join_lookup(labelled_df, sites, "component", "sensor_id"),
        neighbour_counts,
        location_keys,
        "sensor_id",
    )
    return enriched_df.select("sensor_id", "site_id", "site_size", "neighbour_count")
