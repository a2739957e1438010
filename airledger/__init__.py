"""Ingest, align, archive, repair and audit air-quality telemetry on Apache Spark."""

__version__ = "0.1.0"
