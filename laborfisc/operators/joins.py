"""Join helpers for data with potentially skewed join keys."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.sources.files import Files
from laborfisc.sources.scratch import materialize

MAX_BROADCAST_BYTES = 10 * 2**20
MAX_BROADCAST_ROWS = 500_000
# In a salted join, each key gets a share of these buckets proportional to its row count.
SALT_BUCKETS = 1000


def is_small(
    df: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> bool:
    """Return whether a file-backed DataFrame is within the broadcast size and row limits.

    Both are checked, since a row may take a few bytes on disk and a hundred in a hash table. `df`
    may be a selection from its input files, but must not widen their rows.
    """
    paths = [unquote(uri) for uri in df.inputFiles()]
    if not paths:
        return False
    cumulative_sizes = accumulate(map(Files(df.sparkSession, paths[0]).size, paths))
    return (
        all(size <= max_bytes for size in cumulative_sizes) and df.count() <= max_rows
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it passes `is_small`."""
    return F.broadcast(df) if is_small(df, max_bytes) else df


def materialize_for_join(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the computed side of a join so it can be measured and, if small, broadcast.

    Broadcasting avoids shuffling the other side, so skew does not matter. Larger tables use a
    shuffle join. Reading them from storage lets adaptive query execution (AQE) split skewed
    partitions, which it does not do when an aggregation feeds the join directly.
    """
    return broadcast_if_small(materialize(table), max_bytes)


def join_skew_aware(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a lookup table with one row per key, where `n` is the key's row count in `df`.

    If the table is too large to broadcast, hot keys are salted. AQE can miss them because it
    detects skew by byte size and identical rows compress very well. The salt is derived from the
    input partition ID, so it is deterministic across task retries.
    """
    table = materialize(table)
    if is_small(table):
        return df.join(F.broadcast(table.drop("n")), list(keys))
    total_rows = table.agg(F.sum("n")).first()[0]
    table = table.withColumn(
        "_salts", F.ceil(F.col("n") * SALT_BUCKETS / total_rows)
    ).drop("n")
    # Safe to broadcast: fewer than `SALT_BUCKETS` keys can have more than one salt.
    hot_keys_df = F.broadcast(table.filter("_salts > 1").select(*keys, "_salts"))
    salt = F.zeroifnull(F.col("_source") % F.col("_salts"))
    salted_df = df.withColumn("_source", F.spark_partition_id()).join(
        hot_keys_df, list(keys), "left"
    )
    replicated_df = table.withColumn(
        "_salt", F.expr("explode(sequence(0L, _salts - 1))")
    )
    joined_df = salted_df.withColumn("_salt", salt).join(
        replicated_df, [*keys, "_salt"]
    )
    return joined_df.drop("_source", "_salts", "_salt")


def join_null_safe(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `df`."""
    aliases = {key: f"_{key}_of_table" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
