"""Quarantine failed API responses so that one bad stream or sensor does not block the pipeline."""

from pyspark.sql import DataFrame

from airledger.operators.responses import classify_responses, flag_recovered
from airledger.schemas import API_RESPONSES
from airledger.sinks.table import Table, TableSpec, partition_by_day

SUCCESSFUL_RESPONSES = TableSpec(
    API_RESPONSES, ["response_id"], partition_by_day("fetched_at")
)
FAILED_RESPONSES = TableSpec(
    f"{API_RESPONSES}, reason string", ["response_id"], partition_by_day("fetched_at")
)


def quarantine_failed(responses: DataFrame, folder: str) -> DataFrame:
    """Upsert failed responses, with their request, raw body and reason, into the quarantine table and return them."""
    quarantine_table = Table(
        responses.sparkSession, f"{folder}/failed_responses", FAILED_RESPONSES
    )
    return quarantine_table.upsert(
        classify_responses(responses).filter("reason IS NOT NULL")
    )


def route_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Route each response to the failed or successful table. Return the failed ones with a ``recovered`` flag."""
    failed_df = quarantine_failed(responses, folder)
    successful_table = Table(
        responses.sparkSession, f"{folder}/good_responses", SUCCESSFUL_RESPONSES
    )
    return flag_recovered(
        failed_df,
        successful_table.upsert(responses.join(failed_df, "response_id", "left_anti")),
    )
