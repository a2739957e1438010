"""Tests for the block-to-bucket shuffle: message counts and skew from hot keys."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from airledger.llm.block_exchange import (
    FAN_OUT,
    RequestBatch,
    StepCheckpointer,
    plan_shuffle_stages,
    decompress_array,
)
from airledger.llm.suffix_blocks import WinnowingFilter, records

SCREEN_STEP = WinnowingFilter(50)
HOT_ANCHOR = np.uint64(12_345 << 48)


def make_questions(block_id: int) -> RequestBatch:
    anchors = np.unique(
        np.append(
            np.random.default_rng(block_id).integers(0, 1 << 64, 200, np.uint64),
            HOT_ANCHOR,
        )
    )
    return RequestBatch(
        records(SCREEN_STEP.question_type, anchors, np.zeros(len(anchors), bool)),
        anchors,
        None,
    )


def partition_by_address(messages: pa.Table) -> list[pa.Table]:
    messages = messages.combine_chunks()
    return [
        messages.filter(pc.equal(messages["address"], address))
        for address in messages["address"].unique()
    ]


def unpack_anchors(messages: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            decompress_array(compressed, SCREEN_STEP.question_type)["anchor"]
            for compressed in messages["records"].to_pylist()
        ]
    )


@pytest.mark.parametrize(
    ("buckets", "spans"),
    [(0, [1]), (FAN_OUT, [1]), (FAN_OUT + 1, [33, 1]), (50_000_000, [369**2, 369, 1])],
)
def test_stage_count_grows_logarithmically_with_bucket_count(buckets, spans):
    assert [
        stage.span for stage in plan_shuffle_stages(SCREEN_STEP, buckets, FAN_OUT)
    ] == spans


def test_shuffle_respects_fan_out_and_pre_aggregates_hot_key():
    num_blocks, fan_out = 500, 8
    first_stage, *later_stages = plan_shuffle_stages(SCREEN_STEP, num_blocks, fan_out)
    stage_outputs = [
        pa.Table.from_batches(
            [
                first_stage.messages(make_questions(block_id), block_id << 33)
                for block_id in range(num_blocks)
            ]
        )
    ]
    for stage in later_stages:
        stage_outputs.append(
            pa.concat_tables(
                map(stage.hub_messages, partition_by_address(stage_outputs[-1]))
            )
        )
    for messages in stage_outputs:
        assert max(Counter(messages["sender"].to_pylist()).values()) <= fan_out
        assert (
            max(
                np.sum(unpack_anchors(partition) == HOT_ANCHOR)
                for partition in partition_by_address(messages)
            )
            <= 3 * fan_out
        )
        assert np.array_equal(
            np.unique(unpack_anchors(messages)),
            np.unique(unpack_anchors(stage_outputs[0])),
        )


def test_rejects_fan_out_of_one(spark):
    with pytest.raises(ValueError, match="fan_out"):
        StepCheckpointer(spark, fan_out=1)
