"""Least-squares calibration of per-station PM2.5 offsets from the differences between linked neighbours.

The offsets minimise the squared error over all links plus an L2 penalty. This gives the linear system
``(L + I) x = b``, where ``L`` is the graph Laplacian of the links and ``b`` holds each sensor's summed
differences. All eigenvalues are at least 1, so the residual norm bounds the error of every offset.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.graph import connected_components
from airledger.operators.joins import join_lookup
from airledger.session import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OFFSETS_SCHEMA = "sensor_id string, link_count bigint, pm25_offset double"
TOLERANCE = 1e-5
MAX_TASK_LINKS = 500_000


def calibrate(links: DataFrame, max_task_links: int = MAX_TASK_LINKS) -> DataFrame:
    """Compute the offset of every sensor in ``links`` (``sensor_a``, ``sensor_b``, ``difference``).

    Each connected component is an independent system, solved by conjugate gradients. Components with up to
    ``max_task_links`` links are solved in a single task; larger ones use a distributed DataFrame solver.
    """
    links = materialize(links)
    components = connected_components(
        links.selectExpr("sensor_a AS a", "sensor_b AS b")
    )
    labelled_links = materialize(
        join_lookup(
            links,
            components.toDF("sensor_a", "network"),
            "sensor_a",
            spread_by="sensor_b",
        )
    )
    large_components = materialize(
        labelled_links.groupBy("network")
        .count()
        .filter(F.col("count") > max_task_links)
    )
    with_counts = join_lookup(
        labelled_links, large_components, "network", spread_by="sensor_b", how="left"
    )
    offsets = (
        with_counts.filter("count IS NULL")
        .groupBy("network")
        .applyInArrow(_solve_in_task, OFFSETS_SCHEMA)
    )
    return (
        offsets
        if large_components.isEmpty()
        else offsets.unionByName(
            _solve_distributed(with_counts.filter("count IS NOT NULL"))
        )
    )


def _solve_in_task(links: pa.Table) -> pa.Table:
    encoded = pa.concat_arrays(
        [*links["sensor_a"].chunks, *links["sensor_b"].chunks]
    ).dictionary_encode()
    sensors = encoded.dictionary
    endpoints = encoded.indices.to_numpy()
    src, dst = np.split(endpoints, 2)

    def signed_sum_by_sensor(link_values: np.ndarray) -> np.ndarray:
        return np.bincount(endpoints, np.concatenate([link_values, -link_values]))

    offsets = np.zeros(len(sensors))
    residual = direction = signed_sum_by_sensor(links["difference"].to_numpy())
    while (norm_sq := residual @ residual) > TOLERANCE**2:
        matvec = direction + signed_sum_by_sensor(direction[src] - direction[dst])
        step_size = norm_sq / (direction @ matvec)
        offsets = offsets + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / norm_sq * direction
    return pa.table(
        {
            "sensor_id": sensors,
            "link_count": np.bincount(endpoints),
            "pm25_offset": offsets,
        }
    )


def _solve_distributed(links: DataFrame) -> DataFrame:
    """Run conjugate gradients with a Jacobi preconditioner to cut iterations, as each one launches Spark jobs."""
    both_directions = (
        "stack(2, sensor_a, sensor_b, difference, sensor_b, sensor_a, -difference)"
    )
    edges = materialize(
        links.selectExpr(f"{both_directions} AS (sensor_id, neighbour, difference)")
    )
    sensor_totals = edges.groupBy("sensor_id").agg(
        F.count("*").alias("link_count"), F.sum("difference").alias("residual")
    )
    state = materialize(
        sensor_totals.selectExpr("*", "0D AS direction", "0D AS pm25_offset")
    )

    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("link_count") + 1
    prev_rho = 1.0
    while True:
        norm_sq, rho = state.agg(
            F.sum(residual**2), F.sum(residual**2 / diagonal)
        ).first()
        if norm_sq <= TOLERANCE**2:
            return state.select("sensor_id", "link_count", "pm25_offset")
        state = state.withColumn(
            "direction", residual / diagonal + rho / prev_rho * direction
        )
        neighbour_sums = (
            edges.join(
                state.selectExpr("sensor_id AS neighbour", "direction"), "neighbour"
            )
            .groupBy("sensor_id")
            .agg(F.sum(direction).alias("pull"))
        )
        matvec = diagonal * direction - F.col("pull")
        state = materialize(
            state.join(neighbour_sums, "sensor_id")
            .withColumn("image", matvec)
            .drop("pull")
        )
        step_size = rho / state.agg(F.sum(direction * F.col("image"))).first()[0]
        prev_rho = rho
        state = state.withColumns(
            {
                "pm25_offset": F.col("pm25_offset") + step_size * direction,
                "residual": residual - step_size * F.col("image"),
            }
        )
