"""Operators for merging incremental updates into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows that match an update on `keys` and insert the unmatched updates.

    Each input must have one row per key; null keys match each other. Both are scanned only once,
    which matters when `updates_df` is the output of a stateful stream.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    combined_df = target_df.withColumn("_is_change", F.lit(False)).unionByName(
        updates_df.withColumn("_is_change", F.lit(True))
    )
    latest_df = combined_df.groupBy(*keys).agg(
        *[F.max_by(name, "_is_change").alias(name) for name in value_cols]
    )
    return latest_df.select(*target_df.columns)


def add_totals(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the counts and sums in `updates_df` to the existing totals for each key."""
    totals = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in target_df.drop(*keys).dtypes
    ]
    return target_df.unionByName(updates_df).groupBy(*keys).agg(*totals)
