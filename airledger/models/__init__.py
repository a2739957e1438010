"""Telemetry models for imputing missing values and detecting faulty stations."""
