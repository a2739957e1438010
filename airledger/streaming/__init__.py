"""Structured Streaming jobs that keep tables and archives up to date.

Points and corrections can arrive arbitrarily late, so no watermark could safely evict their state. Jobs that
need per-point state therefore keep it in date-partitioned tables instead of the state store, and each micro-batch
reads only the affected partitions. Each job stores its tables and checkpoint under one folder.
"""
