"""Map sensor streams to metrics by slot position or by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The metrics in slots 1 to 5, for each known stream order.
LAYOUTS = {
    "current": ("pm10", "pm25", "humidity", "temperature", "pm1"),
    "legacy": ("pm1", "temperature", "pm25", "pm10", "humidity"),
    "humidity_first": ("humidity", "temperature", "pm25", "pm10", "pm1"),
}
DEFAULT_LAYOUT = "current"
SLOTS = (1, 2, 3, 4, 5)

# Stream name suffix -> metric.
METRIC_BY_SUFFIX = {
    "PM1": "pm1",
    "PM2.5": "pm25",
    "PM10": "pm10",
    "F": "temperature",
    "RH": "humidity",
}


def select_by_layout(layout: Column, exprs_by_layout: dict[str, Column]) -> Column:
    """Select the expression for each row's layout. Unknown and null layouts fall back to the default."""
    result = exprs_by_layout[DEFAULT_LAYOUT]
    for name, expr in exprs_by_layout.items():
        if name != DEFAULT_LAYOUT:
            result = F.when(layout == name, expr).otherwise(result)
    return result


def metric_for_slot(layout: Column, slot: Column) -> Column:
    """Return the metric that the layout assigns to a 1-based slot, or null if the slot is out of range."""
    slot_metrics = select_by_layout(
        layout, {name: F.lit(list(metrics)) for name, metrics in LAYOUTS.items()}
    )
    return F.get(slot_metrics, slot - 1)


def named_metric(sensor_name: Column) -> Column:
    """Look up the metric by the case-insensitive suffix after the name's last hyphen; null if unrecognized."""
    suffix = F.upper(F.trim(F.substring_index(sensor_name, "-", -1)))
    suffix_map = F.create_map(
        *(F.lit(part) for entry in METRIC_BY_SUFFIX.items() for part in entry)
    )
    return F.try_element_at(suffix_map, suffix)
