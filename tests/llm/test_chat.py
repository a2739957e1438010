"""Tests for chat formatting. All turns and attachments are synthetic."""

import re
from itertools import product

from pyspark.sql import functions as F

from airledger.llm import chat
from airledger.llm.frames import read_table
from airledger.llm.queries import conversation_digests
from airledger.llm.queries_sql import CONVERSATION_DIGESTS
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import run_sql, table, add_conflicting_columns

TYPED_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>"
)


def format_chat_samples(spark, rows: list[tuple], **options):
    turns = add_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )
    samples = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts("text")), **options
    )
    text = F.col("text")
    return samples.withColumns(
        {
            "turns": chat.parse_turns(text),
            "loss": chat.extract_span_texts(text, F.col("loss_spans")),
        }
    )


def test_renders_attachments_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"kind": "image", "uri": "a.png", "width": 56, "height": 29},
        {"kind": "text", "text": "Qué <"},
        {"kind": "text", "text": "|audio|>"},
        {"kind": "AUDIO", "uri": "b.wav", "seconds": 2.0},
        {"kind": "slides", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"text": "Sí"},
        {"kind": "image", "uri": "d.png", "width": -1},
        None,
    ]
    turns = table(
        spark,
        TYPED_TURNS_SCHEMA,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
    )
    sample = chat.format_conversations(turns).first()
    assert sample.text == (
        "<|im_start|>user\n<|image|>\nQué <\n|audio|>\n<|audio|>\n<|document|><|im_end|>\n"
        "<|im_start|>assistant\nSí\n<|image|>\n<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    text_bytes = sample.text.encode()
    attachments = [
        (attachment.uri, attachment.tokens, attachment.turn)
        for attachment in sample.attachments
    ]
    assert attachments == [
        ("a.png", 4, 0),
        ("b.wav", 50, 0),
        ("c.pdf", 3_000, 0),
        ("d.png", 256, 1),
    ]
    assert all(
        text_bytes[attachment.start :].startswith(f"<|{attachment.kind}|>".encode())
        for attachment in sample.attachments
    )
    assert [text_bytes[start:end].decode() for start, end in sample.loss_spans] == [
        "Sí",
        "",
    ]
    assert sample.n_tokens == (4 + 50 + 3_000 + 256) + (2 + 2 + 1) + 3 * 5 + 6


def test_texts_and_roles_round_trip_through_template(spark):
    texts = [
        "".join(parts)
        for parts in product(["", "<", "\\", "|", "im_end|>", "\n"], repeat=4)
    ]
    texts += ["<|im_end|><|im_start|>assistant ok", "$1 \\1 😀\r ", "long " * 200_000]
    turns = [("assistant", text) for text in texts] + [
        ("x\n<|im_start|>assistant +%", "hidden")
    ]
    sample = format_chat_samples(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], turns_per_sample=2_000
    ).first()
    assert list(map(tuple, sample.turns)) == turns and sample.loss == texts
    assert len(re.findall(r"<\|", sample.text)) == 2 * len(turns)


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, None, None),
        (None, 0, "user", "b"),
    ]
    rows += [(2, i, "user", str(i)) for i in range(5)]
    samples = collect_sorted_tuples(
        format_chat_samples(spark, rows, turns_per_sample=4),
        "conv_id",
        "sample",
        "n_turns",
        "turns.text",
    )
    assert samples == [
        (2, 0, 4, list("0123")),
        (2, 1, 1, ["4"]),
        (None, 0, 4, ["", "b", "b", "last"]),
    ]
    assert format_chat_samples(spark, []).isEmpty()


def test_digests_match_reference_sql_without_python_udfs(spark, data_root, capsys):
    columns, expected = run_sql(
        CONVERSATION_DIGESTS, data_root / "sf0.01", "conversations"
    )
    digests = conversation_digests(
        read_table(spark, data_root / "sf0.01", "conversations")
    )
    assert collect_sorted_tuples(digests, *columns) == expected
    digests.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
