"""Predefined plans that run each report and job against a dataset folder.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. The dataset is never modified:
jobs write to copies of their targets under ``spark.checkpoint.dir``, so a plan can serve as a dry run.
The companion ``*_sql`` modules define equivalent queries in plain DuckDB SQL.
"""
