"""Time-series reports and summary tables of the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import summaries
from airledger.operators import neighbours, series
from airledger.plans.copies import new_scratch_dir
from airledger.sources.dataset import Dataset


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and missing windows in each sensor's series, relative to its typical reporting interval."""
    return series.find_gaps(Dataset(spark, data_dir)["station_readings"])


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensor channels: runs of ten or more identical values."""
    return series.find_stuck_runs(Dataset(spark, data_dir)["station_readings"])


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated PM2.5 outliers relative to the surrounding readings in time."""
    return series.find_spikes(Dataset(spark, data_dir)["station_readings"])


def resample_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every metric to a common ten-minute grid, filling gaps of up to two hours."""
    return series.resample(Dataset(spark, data_dir)["station_readings"])


def rolling_pm25_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and maximum of PM2.5 for every stored reading."""
    return series.compute_rolling_stats(Dataset(spark, data_dir)["station_readings"])


def station_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily rollups for dashboards, per sensor and fleet-wide."""
    dataset = Dataset(spark, data_dir)
    return summaries.write_rollups(
        dataset["station_readings"], new_scratch_dir(dataset)
    )


def unified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write node readings and station rows to one table, with timestamps and a common temperature unit."""
    dataset = Dataset(spark, data_dir)
    return summaries.write_unified(
        dataset["readings"], dataset["station_readings"], new_scratch_dir(dataset)
    )


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly PM2.5 between stations within one kilometre to detect biased or faulty stations."""
    return neighbours.compare_neighbours(Dataset(spark, data_dir)["station_readings"])


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into connected components, linking neighbours within one kilometre."""
    return neighbours.cluster_sites(Dataset(spark, data_dir)["station_readings"])
