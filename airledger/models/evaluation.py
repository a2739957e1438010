"""Held-out evaluation metrics for comparing a model with its baselines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def report_errors(
    model_name: str, df: DataFrame, label_col: str, *prediction_cols: str
) -> dict[str, float | None]:
    """Log and return the mean absolute error of each prediction column."""
    errors = (
        df.agg(
            *(
                F.avg(F.abs(F.col(name) - F.col(label_col))).alias(name)
                for name in prediction_cols
            )
        )
        .first()
        .asDict()
    )
    log.info("Held-out mean absolute error of %s: %s", model_name, errors)
    return errors


def report_accuracy(
    model_name: str, df: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Log and return the classification accuracy on labelled rows."""
    accuracy = df.agg(
        F.avg((F.col(label_col) == F.col(prediction_col)).cast("int"))
    ).first()[0]
    log.info("Held-out accuracy of %s: %s", model_name, accuracy)
    return accuracy
