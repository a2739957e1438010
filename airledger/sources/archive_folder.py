"""Read a folder of CSV archives as numbered lines, with one CSV record per line.

Each archive is a single file with a percent-encoded name. Records end with CRLF or LF, except inside quotes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from airledger.folders import Folder
from airledger.functions.csv_text import closes_quote, has_lone_quote, leaves_quote_open
from airledger.operators.joins import join_lookup
from airledger.operators.ordering import add_running_totals, add_lag_column
from airledger.session import materialize, setting, spread
from airledger.task_files import FULL_NAME_SUFFIX

# Schema of an archive's end position: its file name in storage, line count and size in bytes.
TAIL = "file_name string, stored_name string, line_count bigint, size bigint"

_LINES_PER_BUCKET = 100_000

# Most archives are small. With Spark's default open cost of 4 MB per file, each task would read only 32 of them.
_SMALL_FILES = "spark.sql.files.openCostInBytes", 128 << 10


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _archive_reader(
    spark: SparkSession, folder: str, suffix: str = ""
) -> DataFrameReader:
    Folder(spark, folder).create()
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*.csv{suffix}")


def fingerprint(spark: SparkSession, folder: str) -> int:
    """Return a hash that changes when any archive is added, removed or modified. Reads only file metadata."""
    files = _archive_reader(spark, folder).format("binaryFile").load(folder)
    with setting(spark, *_SMALL_FILES):
        return (
            files.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
            or 0
        )


class ArchiveScan(NamedTuple):
    """A folder snapshot: its ``file_name``, ``line_no`` and ``line`` rows, plus one `TAIL` row per archive."""

    lines: DataFrame
    tails: DataFrame


def scan_archive(spark: SparkSession, folder: str) -> ArchiveScan:
    """Read all archives in parallel splits, deriving line numbers from each split's line count.

    File names that another program wrote without percent-encoding are kept as they are.
    """
    split_key = ["url_name", "file_block_start"]
    text_df = _archive_reader(spark, folder).text(folder, lineSep="\n")
    full_names = _archive_reader(spark, folder, FULL_NAME_SUFFIX).text(
        folder, wholetext=True
    )
    short_name = F.expr(
        f"left(_metadata.file_name, length(_metadata.file_name) - {len(FULL_NAME_SUFFIX)})"
    )
    with setting(spark, *_SMALL_FILES):
        raw_lines = materialize(
            text_df.selectExpr(
                "_metadata.file_name AS url_name",
                "_metadata.file_block_start",
                "_metadata.file_size AS size",
                "monotonically_increasing_id() AS serial",
                "value AS line",
            )
        )
    splits = materialize(
        raw_lines.groupBy(*split_key, "size")
        .agg(F.min("serial"), F.count("*"), F.bool_or(closes_quote(F.col("line"))))
        .toDF(*split_key, "size", "first_serial", "lines", "has_breaks")
        .join(
            full_names.select(short_name, "value").toDF("url_name", "full_name"),
            "url_name",
            "left",
        )
        .withColumn("stored_name", _percent_decode(F.col("url_name")))
        .withColumn(
            "file_name",
            F.coalesce(
                "full_name", _percent_decode(F.col("stored_name")), "stored_name"
            ),
        )
        .withColumn(
            "line_count",
            F.sum("lines").over(Window.partitionBy("file_name").orderBy(split_key)),
        )
    )

    split_offsets = splits.selectExpr(
        *split_key, "file_name", "line_count - lines + 1 - first_serial AS shift"
    )
    lines_with_offsets = join_lookup(
        spread(raw_lines), split_offsets, split_key, spread_by="serial"
    )
    lines = lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )
    tails = splits.groupBy("file_name").agg(
        *(F.max(c).alias(c) for c in ("stored_name", "line_count", "size"))
    )
    if not splits.filter("has_breaks").isEmpty():
        multiline_files = (
            splits.filter("has_breaks").select("file_name", "has_breaks").distinct()
        )
        flagged_lines = join_lookup(
            lines, multiline_files, "file_name", spread_by="line_no", how="left"
        )
        merged_records = materialize(
            _merge_multiline_records(
                flagged_lines.filter("has_breaks").select(lines.columns)
            )
        )
        lines = (
            flagged_lines.filter("has_breaks IS NULL")
            .select(lines.columns)
            .unionByName(merged_records)
        )
        tails = tails.join(
            merged_records.groupBy("file_name").count(), "file_name", "left"
        )
        tails = tails.withColumn("line_count", F.coalesce("count", "line_count")).drop(
            "count"
        )
    line_without_cr = F.expr(
        "if(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    return ArchiveScan(lines.withColumn("line", line_without_cr), tails)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a multiline quoted field into one record, and renumber the records.

    If the next quote doesn't properly close an opening quote, the line is treated as malformed and is not merged.
    """
    quote_lines = lines.filter(has_lone_quote(F.col("line"))).select(
        "file_name",
        "line_no",
        closes_quote(F.col("line")).alias("closes"),
        F.struct("line_no", leaves_quote_open(F.col("line")).alias("is_open")).alias(
            "mark"
        ),
    )
    bucket = F.expr(f"line_no DIV {_LINES_PER_BUCKET}")
    closing_lines = add_lag_column(
        quote_lines, ["file_name"], "mark", bucket, "before"
    ).filter("closes AND before.is_open")
    continuation_lines = closing_lines.selectExpr(
        "file_name",
        "explode(sequence(before.line_no + 1, line_no)) AS line_no",
        "0 AS begins",
    )
    flagged_lines = materialize(
        lines.join(continuation_lines, ["file_name", "line_no"], "left").fillna(
            1, ["begins"]
        )
    )
    records = add_running_totals(
        flagged_lines, ["file_name"], "line_no", bucket, {"record_no": F.col("begins")}
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    return (
        records.groupBy("file_name", "record_no").agg(record_text).toDF(*lines.columns)
    )
