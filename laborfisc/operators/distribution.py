"""Exact ranks, medians and quantile classes within groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid this, values are split
into narrow log-scale buckets. Only the bucket counts, at most a few thousand per group, share a
window partition; values are compared within their bucket. Group keys and values must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.functions.arithmetic import ratio
from laborfisc.operators.joins import join_skew_aware, materialize_for_join
from laborfisc.sources.scratch import materialize


def with_ranks(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add the group's size `n_group`, its `median`, and `n_below`, its count of lower values.

    The first scan counts rows by group and value, and all statistics are derived from those counts.
    The second scan joins the result back in a single skew-aware join.
    """
    join_keys = [*by, "_range"]
    counts_df = materialize(df.groupBy(*by, value_col).agg(F.count("*").alias("n")))
    counts_df = _with_value_bucket(counts_df, value_col, per_doubling=8)
    buckets_df = _bucket_counts(counts_df, by, F.sum("n"))
    buckets_df = buckets_df.join(
        _medians(counts_df, buckets_df, by, value_col), list(by)
    )
    ranks_df = counts_df.join(buckets_df, join_keys).withColumn(
        "n_below", _n_below(by, value_col)
    )

    rank_cols = ("n_group", "n_below", "median")
    ranked_df = join_skew_aware(
        df, ranks_df.select(*by, value_col, "n", *rank_cols), [*by, value_col]
    )
    return ranked_df.select(*df.columns, *rank_cols)


def quantile_classes(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    n_classes: int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Split each group into equal-frequency classes by value, keeping ties in the same class.

    Returns one row per group and 1-based `quantile_class`, with the row count `n`, the `lowest` and
    `highest` value, and a count of matching rows for each entry in `conditions`. Only the few
    buckets that span a class boundary are aggregated by individual value.
    """
    keys = [*by, "_range"]
    bucketed_df = _with_value_bucket(df, value_col, per_doubling=64)
    joined_df = bucketed_df.join(
        materialize_for_join(_bucket_counts(bucketed_df, by, F.count("*"))), keys
    )

    def assign_class(n_below: str) -> Column:
        return F.expr(f"int(1 + {n_classes:d} * ({n_below}) DIV n_group)")

    spans_boundary = assign_class("_n_through - _n_range") != assign_class(
        "_n_through - 1"
    )
    partial_df = joined_df.groupBy(
        *keys, "n_group", "_n_through", F.when(spans_boundary, F.col(value_col))
    ).agg(
        F.count("*").alias("n"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return (
        partial_df.withColumn("n_below", _n_below(by, "lowest"))
        .groupBy(*by, assign_class("n_below").alias("quantile_class"))
        .agg(
            F.sum("n").alias("n"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            *[F.sum(name).alias(name) for name in conditions],
        )
    )


def _with_value_bucket(df: DataFrame, value_col: str, per_doubling: int) -> DataFrame:
    scale_expr = f"asinh(double(`{value_col}`)) * {per_doubling} / ln(2)"
    return df.withColumn("_range", F.expr(f"zeroifnull(floor({scale_expr}))"))


def _bucket_counts(
    bucketed_df: DataFrame, by: Sequence[str], count_expr: Column
) -> DataFrame:
    """Return each bucket's row count, group total and cumulative count within the group."""
    group_window = Window.partitionBy(*by)
    buckets_df = bucketed_df.groupBy(*by, "_range").agg(count_expr.alias("_n_range"))
    return buckets_df.withColumns(
        {
            "n_group": F.sum("_n_range").over(group_window),
            "_n_through": F.sum("_n_range").over(group_window.orderBy("_range")),
        }
    )


def _n_below(by: Sequence[str], value_col: str) -> Column:
    """Count the group's records with a lower value, where each row represents `n` records."""
    desc_window = Window.partitionBy(*by, "_range").orderBy(F.desc(value_col))
    return F.col("_n_through") - F.sum("n").over(desc_window)


def _medians(
    counts_df: DataFrame, buckets_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Average each group's two middle values, using only the one or two buckets containing them."""
    median_buckets_df = buckets_df.filter(
        "n_group BETWEEN 2 * (_n_through - _n_range) AND 2 * _n_through"
    )
    lower = F.expr(f"max(`{value_col}`) FILTER (WHERE 2 * n_below < n_group)")
    upper = F.expr(f"max(`{value_col}`) FILTER (WHERE 2 * n_below <= n_group)")
    return (
        counts_df.join(median_buckets_df, [*by, "_range"])
        .withColumn("n_below", _n_below(by, value_col))
        .groupBy(*by)
        .agg(ratio(lower + upper, F.lit(2)).alias("median"))
    )
