"""Chat formatting: render typed content parts as one marked-up text, with a loss mask and a list of attachments.

A turn is rendered as ``<|im_start|>role``, a newline, its parts one per line, then ``<|im_end|>`` and a newline.
This module uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once

PART_TYPE = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SAMPLE_KEYS = ["conv_id", "sample"]


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by adding a backslash between its ``<`` and ``|``. Other text is unchanged."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Converts a part to a segment: its markup and the number of tokens it expands to in the model.

    Override a ``visit_`` method to support another model. Text token counts are estimated from byte length, and
    an attachment with a missing or non-positive size falls back to ``unsized_tokens``.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1_000
    unsized_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's kind. A null or unknown kind is treated as a document if it has a URI, else as text."""
        kind = F.lower(part["kind"])
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(
                (kind == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        markup = escape_control_tokens(F.coalesce(part["text"], F.lit("")))
        return segment(
            "text", markup, F.ceil(F.octet_length(markup) / self.bytes_per_token)
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(F.greatest(part[dim], F.lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._attachment(
            "audio", part, F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._attachment(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def _attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        token_count = F.when(tokens.try_cast("int") > 0, tokens).otherwise(
            self.unsized_tokens
        )
        return segment(kind, F.lit(f"<|{kind}|>"), token_count, part["uri"])


def segment(
    kind: str, markup: Column, tokens: Column, uri: Column | None = None
) -> Column:
    uri = F.lit(None).cast("string") if uri is None else uri
    fields = {
        "kind": F.lit(kind),
        "markup": markup,
        "tokens": tokens.cast("long"),
        "uri": uri,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_sample: int = 1_024,
) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``parts``) as samples, where each part is a `PART_TYPE`.

    Conversations are split into one ``sample`` per ``turns_per_sample`` turn numbers, so a very long one never has
    to fit in a single task. Each sample has ``text``, ``n_turns``, the expanded ``n_tokens``, ``loss_spans`` over the
    trained role's text parts, and ``attachments`` in placeholder order. Offsets are in UTF-8 bytes.

    A null role, text, part or parts array is treated as empty. Null turn numbers sort last in sample 0. Rows with a
    duplicate turn number are all kept, ordered by role and content. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    role = F.coalesce("role", F.lit(""))
    sample = F.expr(f"greatest(turn, 0) div {turns_per_sample}")
    segments = _turn_segments(role, F.col("parts"), visitor)
    turns_df = turns.select(
        "conv_id",
        sample.alias("sample"),
        "turn",
        role.alias("role"),
        segments.alias("segments"),
    )

    sample_window = Window.partitionBy(_SAMPLE_KEYS)
    turn_rank = F.row_number().over(
        sample_window.orderBy(F.asc_nulls_last("turn"), "role", "segments")
    )
    segments_df = turns_df.withColumn("place", turn_rank).select(
        "*", F.posexplode("segments").alias("step", "segment")
    )
    segments_df = segments_df.select(
        *_SAMPLE_KEYS, "turn", "role", "place", "step", "segment.*"
    )
    byte_length = F.octet_length("markup")
    end = F.sum(byte_length).over(
        sample_window.orderBy("place", "step").rowsBetween(Window.unboundedPreceding, 0)
    )
    segments_df = segments_df.withColumn("end", end).withColumn(
        "start", F.col("end") - byte_length
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    is_text = F.col("kind") == "text"
    is_attachment = ~F.col("kind").isin("text", "control")
    return segments_df.groupBy(_SAMPLE_KEYS).agg(
        F.array_join(
            collect_sorted(F.lit(True), "start", "markup")["markup"], ""
        ).alias("text"),
        F.max("place").cast("long").alias("n_turns"),
        F.sum("tokens").alias("n_tokens"),
        collect_sorted(is_text & (F.col("role") == trained_role), "start", "end").alias(
            "loss_spans"
        ),
        collect_sorted(is_attachment, "start", "kind", "uri", "tokens", "turn").alias(
            "attachments"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of turns, each with its original ``role`` and ``text``."""

    def parse_turn(turn_markup: Column) -> Column:
        fields = F.split(turn_markup, "\n", 2)
        return F.struct(
            F.url_decode(fields[0]).alias("role"),
            unescape_control_tokens(fields[1]).alias("text"),
        )

    turn_pattern = F.lit(f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}")
    return F.transform(F.regexp_extract_all(text, turn_pattern, 1), parse_turn)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each span."""

    def extract_span(text_bytes: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape_control_tokens(
            F.substring(text_bytes, start + 1, end - start).cast("string")
        )

    return evaluate_once(
        text.cast("binary"),
        lambda text_bytes: F.transform(
            spans, lambda span: extract_span(text_bytes, span)
        ),
    )


def _turn_segments(role: Column, parts: Column, visitor: PartVisitor) -> Column:
    """Build a turn's segments. Newlines between parts also prevent adjacent texts from forming a control token."""
    header = segment(
        "control",
        F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")),
        F.lit(3),
    )
    newline = segment("control", F.lit("\n"), F.lit(1))
    footer = segment("control", F.lit(TURN_END + "\n"), F.lit(2))
    lines = F.flatten(
        F.transform(
            F.coalesce(parts, F.array()),
            lambda part: F.array(newline, visitor.visit(part)),
        )
    )
    return F.concat(
        F.array(header), F.filter(lines, lambda _, index: index > 0), F.array(footer)
    )
