"""Skew-resistant joins for when one sensor, session or stream holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.session import estimate_size_bytes, materialize

NUM_SALT_BUCKETS = 16

# A key is hot if it has more than this share of the rows.
HOT_KEY_MIN_SHARE = 0.005


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the Spark session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def hot_key_condition(df: DataFrame, column: str) -> Column:
    """Return a condition matching null and every hot key in a column, possibly with a few false positives.

    Finding the keys takes one pass over the column and yields at most ``1 / HOT_KEY_MIN_SHARE`` values.
    """
    hot_keys = (
        df.select(column).dropna().freqItems([column], HOT_KEY_MIN_SHARE).first()[0]
    )
    return F.isnull(column) | F.col(column).isin(hot_keys)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    regroup_by: Sequence[str | Column] = (),
    is_stored: bool = False,
) -> DataFrame:
    """Join facts to a lookup table that has few rows per key. ``how`` is ``inner`` or ``left``.

    Lookups grow with the fleet, so one is broadcast only if it fits the threshold. Spark overestimates the size
    of a derived lookup and would shuffle the facts before learning the real size, so such a lookup is materialized
    and measured first. If it is still too large, each key is salted into `NUM_SALT_BUCKETS` buckets by the
    ``spread_by`` column, and adaptive execution splits any partitions that remain skewed. Set ``is_stored`` if the
    facts are cheap to scan twice: then only hot keys are salted, and only their lookup rows are replicated.

    The salted shuffle breaks data locality, so a later partial aggregation would hold nearly all of a task's rows
    without combining any. Pass some of its grouping keys as ``regroup_by`` to repartition after a salted join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not is_broadcastable(lookup):
        lookup = materialize(lookup)
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    num_salts = (
        F.when(hot_key_condition(facts, keys[-1]), NUM_SALT_BUCKETS).otherwise(1)
        if is_stored
        else F.lit(NUM_SALT_BUCKETS)
    )
    # Hashing the partition id also spreads identical rows. Unlike a random salt, it is stable across task retries.
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(spread_by, F.spark_partition_id()), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a merge join: Spark's size estimate ignores replication, so it would broadcast if few lookup columns are used.
    joined_df = salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
    return joined_df.repartition(*regroup_by) if regroup_by else joined_df


def union_with_label(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, storing each one's key in ``label_col``. Missing columns are null."""
    union_df, *other_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df
