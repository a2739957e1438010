"""Batch jobs that modify stored tables and archives. Each is safe to interrupt and rerun."""
