"""Streaming node sync that keeps the readings table up to date with the source tree."""

import logging
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.nodes import date_coverage, decode_nodes, follows, live_cursor
from airledger.polling import poll, retry
from airledger.session import materialize
from airledger.sinks.stores import NodeStore
from airledger.streaming.batches import start_batches

log = logging.getLogger(__name__)

POLL_SECONDS = 120


def run_node_sync(
    nodes: DataFrame,
    store: NodeStore,
    every_seconds: int | None = None,
    stop_event: Event | None = None,
) -> None:
    """Run the sync until caught up or, if an interval is given, until stopped. Restart it after a failure."""
    stop_event = stop_event or Event()

    def run_query() -> None:
        query = start_node_sync(nodes, store, every_seconds)
        while not query.awaitTermination(1):
            if stop_event.is_set():
                query.stop()

    poll(run_query, every_seconds, stop_event)


def start_node_sync(
    nodes: DataFrame, store: NodeStore, every_seconds: int | None = None
) -> StreamingQuery:
    """Upsert nodes that have a date and a key after the cursor, then advance the cursor to the max key seen.

    Nodes can arrive out of order, so they are filtered against the sync's initial cursor rather than the
    current one, even after a restart. Setting the cursor manually starts a new sync from that position.
    """
    origin = store.sync_origin()
    initial_cursor = live_cursor(store.cursors.read(origin))
    if initial_cursor is None:
        log.warning(
            "%s has no row, so no node is loaded. Import or bootstrap the cursor.",
            store.cursors.path,
        )
    pending_nodes = nodes.filter(follows(initial_cursor))

    def process_batch(batch_df: DataFrame) -> None:
        decoded_df = materialize(decode_nodes(batch_df)).withColumn(
            "has_date", F.col("observed_at").isNotNull()
        )
        stats = date_coverage(decoded_df).first()
        if stats.dated_count:
            retry(store.readings.upsert, decoded_df.filter("has_date"))
        if stats.node_count:
            retry(store.advance_cursor, stats.last_key)
        log.info(
            "Nodes: %d found, %d skipped, %d written",
            stats.node_count,
            stats.undated_count,
            stats.dated_count,
        )

    return start_batches(
        pending_nodes,
        process_batch,
        f"{store.folder}/_checkpoints/nodes-{origin}",
        every_seconds,
    )
