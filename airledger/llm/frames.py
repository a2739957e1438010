"""DataFrame helpers shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the held-out fold (25%), which must not be used for training. False for null ids."""
    fold = F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def row_identity() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
    )
