"""Rankings and shares for report tables.

Except for the top-N helpers, these run an unpartitioned window over the full input. They are meant
for aggregates with one row per state, tax or sector; use `distribution` for record-level ranks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.functions import ColumnOrName
from laborfisc.functions.arithmetic import percent, ratio


def with_position(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Prepend a 1-based `position` column, numbering the rows by `order_by`."""
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top `n` rows with a leading `position`. Each task emits at most `n` rows."""
    return with_position(df.orderBy(*order_by).limit(n), *order_by)


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return each group's top `n` rows with their `position`. Spark limits before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def share_of_total(value: ColumnOrName) -> Column:
    """Return each value as a percentage of the column total."""
    return percent(value, F.sum(value).over(Window.partitionBy()))


def cumulative_share(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the running total as a percentage of the column total."""
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return ratio(
        F.sum(value).over(window) * 100, F.sum(value).over(Window.partitionBy())
    )
