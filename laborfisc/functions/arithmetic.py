"""Ratios, rounding and aggregates. Division by zero returns null, never an error or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborfisc.functions import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a percentage of `whole`."""
    return ratio(part, whole) * 100


def percent_above(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage by which `value` exceeds `base`."""
    return percent(as_column(value) - as_column(base), base)


def growth_pct(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the percentage growth from `previous` to `current`."""
    return (ratio(current, previous) - 1) * 100


def round_half_even(value: ColumnOrName, places: int = 2) -> Column:
    """Round a double as NumPy does: scale it, round half to even, then scale it back.

    Spark's `bround` uses the decimal string and rounds 1.015 to 1.02; this returns 1.01.
    """
    scale = 10**places
    return F.rint(as_column(value) * scale) / scale


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate to sum / count as a double, avoiding the six-place limit of `avg` on decimals."""
    return ratio(F.sum(value), F.count(value))


def rounded_mean(value: ColumnOrName, places: int = 2) -> Column:
    """Aggregate doubles to their mean, rounded half to even.

    Means of rounded values often fall exactly on a rounding tie. Summing as decimals and first
    rounding to nine places prevents floating-point error from breaking the tie.
    """
    mean = F.avg(as_column(value).cast("decimal(34,12)"))
    return F.bround(F.round(mean, 9), places).cast("double")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_total(amount: ColumnOrName) -> Column:
    """Sum monetary amounts to an exact decimal, returning 0 for empty or all-null input."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)
