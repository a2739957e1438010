"""Tests for column expressions, using hand-picked and generated values."""

import csv
import io
import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.functions import numbers, times
from airledger.sources.archive_folder import scan_archive


def evaluate_expression(spark, expression, values, data_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_formats_timestamps_in_utc(spark):
    timestamps_ms = [1741487400123, -1, 253402300799999]
    assert evaluate_expression(spark, times.format_iso, timestamps_ms, pa.int64()) == [
        "2025-03-09T02:30:00.123Z",
        "1969-12-31T23:59:59.999Z",
        "9999-12-31T23:59:59.999Z",
    ]
    assert evaluate_expression(
        spark, times.format_stamp, timestamps_ms[:1], pa.int64()
    ) == ["2025-03-09T02:30:00.000"]


@pytest.mark.parametrize("precision, scale", [(8, 2), (10, 8), (11, 8)])
def test_rounding_matches_exact_decimal_arithmetic(spark, precision, scale):
    rng = Random(precision)
    upper_bound = 10**precision
    unscaled_values = [
        0,
        upper_bound - 1,
        upper_bound,
        *(rng.randrange(10 ** rng.randint(1, precision)) for _ in range(1500)),
    ]
    boundaries = [
        (unscaled + fraction) / 10**scale
        for unscaled in unscaled_values
        for fraction in (0, 0.5)
    ]
    values = [
        sign * math.nextafter(boundary, toward)
        for boundary in boundaries
        for toward in (0, boundary, upper_bound)
        for sign in (1, -1)
    ]

    def reference_to_decimal(value: float) -> Decimal | None:
        rounded = Decimal(repr(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return rounded if abs(rounded) < 10 ** (precision - scale) else None

    data_type = f"decimal({precision},{scale})"
    expected = [*map(reference_to_decimal, values), None, None, None]
    values += [1e300, -math.inf, math.nan]
    assert (
        evaluate_expression(
            spark,
            lambda value: numbers.to_decimal(value, data_type),
            values,
            pa.float64(),
        )
        == expected
    )
    overflows = evaluate_expression(
        spark,
        lambda value: numbers.overflows_decimal(value, data_type),
        values,
        pa.float64(),
    )
    assert overflows == [value is None for value in expected]
