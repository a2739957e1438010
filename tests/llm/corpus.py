"""Builders for small test corpora. All texts and languages are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "the and ing er st on an wh ly ed ou re".split(),
    "south": "ción la os que mi ña do ar ez ju ca ío".split(),
    "east": "на ко ст ов ли ра не то ми ду же по".split(),
}

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score spans kept start bytes block item group identity fingerprint leaks label script sample a.b".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "north") -> str:
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Omitted trailing columns are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for name collisions."""
    return add_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def make_edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, a duplicate row, a duplicate id and a null id."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "?! 12",
        "ÄÖ ß x\x00y 😀",
        generate_text(first_id, 50_000),
    ]
    duplicate_row = first_id + 50, generate_text(first_id + 1)
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text(first_id + 2)),
        (None, generate_text(first_id + 3)),
    ]


def run_sql(
    statement: str, folder: Path, table_name: str
) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'")
    result = connection.sql(statement)
    return result.columns, sorted(result.fetchall())
