"""Unions and row counts across multiple DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(label_cols: Sequence[str], dfs: Mapping[tuple, DataFrame]) -> DataFrame:
    """Return the labels and `n_rows` of each DataFrame, even if empty, counted in one stage."""
    spark = next(iter(dfs.values())).sparkSession
    labels = F.array(*[F.struct(*map(F.lit, key)) for key in dfs])
    labels_df = spark.tvf.posexplode(labels).select("pos", "col.*")
    indexed_dfs = [
        df.selectExpr(f"{pos} AS pos") for pos, df in enumerate(dfs.values())
    ]
    counts_df = labels_df.join(
        reduce(DataFrame.union, indexed_dfs).groupBy("pos").count(), "pos", "left"
    )
    return counts_df.fillna(0, "count").drop("pos").toDF(*label_cols, "n_rows")
