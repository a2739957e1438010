"""Block-level shuffle for byte-level work, where one Spark row per item would cost 100x the size of the text.

Items are stored in blocks of about two million, one row per block. In an exchange, each block sends a request for
each distinct key, Spark groups equal keys into buckets, and each bucket's responses are routed back to the blocks.

If every block wrote to every bucket, the message count would grow quadratically with the input. Each sender therefore
writes to at most `FAN_OUT` addresses; beyond that, requests go through intermediate hubs that each serve a range of
buckets. Blocks and hubs deduplicate keys before sending, so even a hot key cannot skew a bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from airledger.folders import TempFolder
from airledger.llm.arrays import counts_to_offsets, find_runs, mix_hash64
from airledger.session import new_scratch_folder, setting

FAN_OUT = 1_024

_MESSAGE_SCHEMA = "address long, sender long, records binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark reads Parquet in batches of thousands of rows, but a batch never spans files, so this caps its size.
_BLOCKS_PER_FILE = 8


class RequestBatch(NamedTuple):
    """Deduplicated request ``records`` sorted by their key ``hashes``, and the ``items`` they represent."""

    records: np.ndarray
    hashes: np.ndarray
    items: Any


class ExchangeStep(Protocol):
    """One request/response round. ``ask`` and ``combine`` must be deterministic: they are recomputed, not stored."""

    question_type: np.dtype
    answer_type: np.dtype
    result_type: str

    def ask(self, block: dict) -> RequestBatch: ...

    def combine(self, requests: np.ndarray) -> RequestBatch:
        """Merge the requests from multiple senders into one request per key."""

    def answer(self, combined: np.ndarray, bucket: int) -> np.ndarray:
        """Compute responses to the combined requests, each of which aggregates all requests for its key."""

    def share(
        self, requests: np.ndarray, combined: RequestBatch, responses: np.ndarray
    ) -> np.ndarray:
        """Map the responses to the combined requests back to the original requests."""

    def finish(
        self, block: dict, requests: RequestBatch, responses: np.ndarray
    ) -> pa.Table: ...


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, which works well for sorted or small numbers."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), values.itemsize).T.ravel(), 1
    )


def decompress_array(payload: bytes, dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8)
    itemsize = np.dtype(dtype).itemsize
    return (
        byte_planes.reshape(itemsize, len(byte_planes) // itemsize)
        .T.ravel()
        .view(dtype)
    )


class StepCheckpointer:
    """Checkpoints each step to shared scratch storage, then deletes its shuffle files and earlier checkpoints.

    This bounds disk usage to one step, and losing an executor recomputes at most part of one step.
    """

    def __init__(self, spark: SparkSession, fan_out: int = FAN_OUT):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self._spark, self._fan_out = spark, fan_out
        self._held: list[TempFolder] = []

    def write(self, df: DataFrame) -> DataFrame:
        checkpointed_df = self._hold(df)
        while len(self._held) > 1:
            self._held.pop(0).remove()
        return checkpointed_df

    def exchange(
        self, blocks: DataFrame, step: ExchangeStep, num_buckets: int
    ) -> DataFrame:
        """Run one step on the latest checkpoint, whose rows must each have a unique ``block`` number."""
        stages = plan_shuffle_stages(step, num_buckets, self._fan_out)
        messages, hub_inputs = stages[0].send(blocks), []
        for stage in stages[1:]:
            hub_inputs.append(self._hold(messages))
            messages = stage.forward(hub_inputs[-1])
        replies = self._hold(stages[-1].reply(messages))
        for stage in reversed(stages[1:]):
            replies = self._hold(stage.hand_back(hub_inputs.pop(), replies))
        return self.write(stages[0].receive(blocks, replies))

    def _hold(self, df: DataFrame) -> DataFrame:
        folder = new_scratch_folder(self._spark, "step")
        self._held.append(folder)
        rows_per_file = _BLOCKS_PER_FILE if "block" in df.columns else 0
        writer = df.write.options(compression="zstd", maxRecordsPerFile=rows_per_file)
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            writer.parquet(folder.path)
        return self._spark.read.schema(df.schema).parquet(folder.path)


@dataclass(frozen=True)
class ShuffleStage:
    """One shuffle stage that routes requests toward the buckets, which partition the hashes into equal ranges.

    Each group of ``span`` consecutive buckets has ``span`` addresses, and a sender writes to one of them. In the
    last stage the span is 1, so the addresses are the buckets themselves.
    """

    step: ExchangeStep
    buckets: int
    span: int

    def send(self, blocks: DataFrame) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    block = batch.slice(row, 1).to_pylist()[0]
                    yield self.messages(self.step.ask(block), block["block"])

        return blocks.mapInArrow(build_requests, _MESSAGE_SCHEMA)

    def forward(self, hub_input: DataFrame) -> DataFrame:
        return hub_input.groupBy("address").applyInArrow(
            lambda messages: self.hub_messages(messages), _MESSAGE_SCHEMA
        )

    def reply(self, bucket_input: DataFrame) -> DataFrame:
        def build_replies(messages: pa.Table) -> pa.Table:
            return self._replies(
                messages,
                lambda combined: self.step.answer(
                    combined, messages["address"][0].as_py()
                ),
            )

        return bucket_input.groupBy("address").applyInArrow(
            build_replies, _MESSAGE_SCHEMA
        )

    def hand_back(self, hub_input: DataFrame, replies: DataFrame) -> DataFrame:
        def route_replies(messages: pa.Table, hub_replies: pa.Table) -> pa.Table:
            return self._replies(messages, lambda _: self._answers(hub_replies))

        return (
            hub_input.groupBy("address")
            .cogroup(replies.groupBy("sender"))
            .applyInArrow(route_replies, _MESSAGE_SCHEMA)
        )

    def receive(self, blocks: DataFrame, replies: DataFrame) -> DataFrame:
        def finish_block(block_table: pa.Table, block_replies: pa.Table) -> pa.Table:
            block = block_table.to_pylist()[0]
            return self.step.finish(
                block, self.step.ask(block), self._answers(block_replies)
            )

        return (
            blocks.groupBy("block")
            .cogroup(replies.groupBy("sender"))
            .applyInArrow(finish_block, self.step.result_type)
        )

    def hub_messages(self, incoming: pa.Table) -> pa.Table:
        combined = self.step.combine(np.concatenate(self._questions(incoming)))
        return pa.table(self.messages(combined, incoming["address"][0].as_py()))

    def messages(self, requests: RequestBatch, sender: int) -> pa.RecordBatch:
        """Build one message per bucket group from a contiguous slice of requests, so addresses follow request order."""
        group_ids = (
            (requests.hashes >> np.uint64(32)).view(np.int64) * self.buckets >> 32
        ) // self.span
        starts, counts = find_runs(group_ids)
        salt = int(mix_hash64(np.array([sender], np.uint64))[0]) % self.span
        payloads = [
            compress_array(requests.records[start : start + size])
            for start, size in zip(starts, counts)
        ]
        columns = [
            group_ids[starts] * self.span + salt,
            np.full(len(starts), sender),
            pa.array(payloads, pa.binary()),
        ]
        return pa.record_batch(columns, ["address", "sender", "records"])

    def _questions(self, messages: pa.Table) -> list[np.ndarray]:
        return [
            decompress_array(payload, self.step.question_type)
            for payload in messages["records"].to_pylist()
        ]

    def _answers(self, replies: pa.Table) -> np.ndarray:
        parts = [
            decompress_array(payload, self.step.answer_type)
            for payload in replies.sort_by("address")["records"].to_pylist()
        ]
        return np.concatenate([np.empty(0, self.step.answer_type), *parts])

    def _replies(
        self, messages: pa.Table, get_responses: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        parts = self._questions(messages)
        requests = np.concatenate(parts)
        combined = self.step.combine(requests)
        responses = self.step.share(requests, combined, get_responses(combined.records))
        payloads = [
            compress_array(part)
            for part in np.split(
                responses, counts_to_offsets([len(part) for part in parts])[1:-1]
            )
        ]
        return messages.set_column(2, "records", pa.array(payloads, pa.binary()))


def plan_shuffle_stages(
    step: ExchangeStep, num_buckets: int, fan_out: int
) -> list[ShuffleStage]:
    """Plan the fewest stages that reach all buckets within ``fan_out``, with equal branching to balance hub load."""
    num_stages = next(n for n in count(1) if fan_out**n >= num_buckets)
    branching_factor = next(
        factor for factor in count(1) if factor**num_stages >= num_buckets
    )
    return [
        ShuffleStage(step, num_buckets, branching_factor**remaining)
        for remaining in reversed(range(num_stages))
    ]
