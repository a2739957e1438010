"""Classify which metric a stream measures from its values."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.layouts import named_metric
from airledger.functions.times import DAY_MS
from airledger.operators.alignment import filter_valid_points
from airledger.schemas import METRICS
from airledger.session import materialize

# No metric reads above this; larger values are error codes.
_MAX_PLAUSIBLE_VALUE = 2_000


def _stream_statistics(points: DataFrame, min_points: int) -> DataFrame:
    """Compute summary statistics of each stream's plausible values, log-scaled to reduce the effect of spikes."""
    deduped_df = (
        filter_valid_points(points)
        .groupBy("stream_id", "time_ms")
        .agg(F.max_by("val", "seq").alias("val"))
    )
    scaled_df = deduped_df.selectExpr(
        "*",
        f"if(val BETWEEN 0 AND {_MAX_PLAUSIBLE_VALUE}, log1p(val), NULL) AS size",
        f"2 * pi() * pmod(time_ms, {DAY_MS}) / {DAY_MS} AS angle",
    )
    agg_exprs = {
        "point_count": "count(*)",
        "level": "avg(size)",
        "spread": "stddev_pop(size)",
        "lowest": "min(size)",
        "highest": "max(size)",
        "zero_share": "avg(int(val = 0))",
        "morning_swing": "covar_pop(size, sin(angle))",
        "midnight_swing": "covar_pop(size, cos(angle))",
    }
    stats_df = scaled_df.groupBy("stream_id").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    return stats_df.filter(F.col("point_count") >= min_points).fillna(0.0)


def classify_streams(
    points: DataFrame,
    streams: DataFrame,
    min_points: int = 10,
    holdout_divisor: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Predict each stream's metric with a random forest, trained on the named streams that aren't held out.

    The three particle sizes have similar distributions, but within a session PM1 < PM2.5 < PM10. The
    features therefore include each stream's level relative to the other streams in its session.
    """
    stats_df = _stream_statistics(points, min_points)
    level_window = Window.partitionBy("session_id").orderBy("level")
    tiebreak_window = Window.partitionBy("session_id").orderBy(
        "level", "spread", "highest", "point_count"
    )
    rank_features = {
        "streams_below": F.rank().over(level_window),
        "streams_above": F.count("*").over(Window.partitionBy("session_id"))
        - F.count("*").over(level_window),
        "gap_below": F.coalesce(
            F.col("level") - F.lag("level").over(tiebreak_window), F.lit(-1.0)
        ),
        "gap_above": F.coalesce(
            F.lead("level").over(tiebreak_window) - F.col("level"), F.lit(-1.0)
        ),
        "above_lowest": F.col("level") - F.min("level").over(level_window),
    }
    labelled_df = streams.filter("stream_id != 0").select(
        "session_id",
        "slot",
        "stream_id",
        named_metric(F.col("sensor_name")).alias("named_metric"),
        (F.col("session_id") % holdout_divisor == 0).alias("held_out"),
    )
    features_df = materialize(
        labelled_df.join(stats_df, "stream_id").withColumns(rank_features)
    )
    feature_cols = [
        name
        for name in (*stats_df.columns, *rank_features)
        if name not in ("stream_id", "point_count")
    ]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(features_df)

    metrics = F.lit(list(METRICS))
    train_df = assembled_df.filter("named_metric IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        predictions_df = assembled_df.withColumn(
            "prediction", F.lit(METRICS.index("pm25"))
        )
    else:
        label = (F.array_position(metrics, F.col("named_metric")) - 1).cast("double")
        classifier = RandomForestClassifier(numTrees=16, maxDepth=7, seed=seed)
        predictions_df = classifier.fit(train_df.withColumn("label", label)).transform(
            assembled_df
        )
    predicted_metric = F.get(metrics, F.col("prediction").cast("int")).alias(
        "predicted_metric"
    )
    return predictions_df.select(
        "session_id",
        "slot",
        "point_count",
        "named_metric",
        "held_out",
        predicted_metric,
    )
