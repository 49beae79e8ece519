"""Date, month and quarter helpers. Quarters are encoded as YYYY0Q integers and days as YYYYMMDD."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions import ColumnOrName, as_column
from laborfisc.functions.labels import decode, text_array

_YEAR_PATTERN = "[1-9][0-9]{3}"
_QUARTER_PATTERN = f"{_YEAR_PATTERN}0[1-4]"
_PERIOD_PATTERN = f"{_YEAR_PATTERN}(?:0[1-4])?"


def list_quarters(years: Iterable[int]) -> tuple[int, ...]:
    """Return every quarter of the given years as YYYY0Q."""
    return tuple(year * 100 + quarter for year in years for quarter in range(1, 5))


def list_months(years: Iterable[int]) -> tuple[int, ...]:
    """Return every month of the given years as YYYYMM."""
    return tuple(year * 100 + month for year in years for month in range(1, 13))


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.make_date(year, month, F.lit(1))


def date_key(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build the YYYYMMDD key used by the time dimension."""
    return as_column(year) * 10000 + as_column(month) * 100 + as_column(day)


def month_name(month: ColumnOrName) -> Column:
    """Map a month number to its full English name."""
    return F.date_format(month_start(F.lit(2000), month), "MMMM")


def month_label(month: ColumnOrName) -> Column:
    """Map a month number to its Portuguese abbreviation."""
    return F.get(text_array(codes.MONTH_LABELS), as_column(month) - 1)


def season(month: ColumnOrName) -> Column:
    """Map a month number to its southern-hemisphere season."""
    season_by_month = {
        number: name
        for name, months in codes.SEASON_MONTHS.items()
        for number in months
    }
    return decode(month, season_by_month)


def quarter_year(period: ColumnOrName) -> Column:
    """Extract the year from a six-digit period, or return null for any other value."""
    period = as_column(period)
    return F.when(period.between(100000, 999999), F.floor(period / 100).cast("int"))


def quarter_label(period: ColumnOrName) -> Column:
    """Format a period such as 202001 as 'T1 2020'. Return null unless it has six digits."""
    return F.concat(
        F.lit("T"), as_column(period) % 100, F.lit(" "), quarter_year(period)
    )


def expand_periods(text: ColumnOrName) -> Column:
    """The array of periods that '2020-2024', '202003-202102' or '2020,2022' stands for.

    Ranges include both ends. A reversed range, null and any other text give an empty array.
    """
    text = as_column(text)
    start = F.substring_index(text, "-", 1).try_cast("int")
    end = F.substring_index(text, "-", -1).try_cast("int")
    quarters = F.transform(
        F.sequence(_quarter_index(start), _quarter_index(end)),
        lambda index: (F.floor(index / 4) * 100 + index % 4 + 1).cast("int"),
    )
    return (
        F.when(
            text.rlike(rf"^{_YEAR_PATTERN}-{_YEAR_PATTERN}\z") & (start <= end),
            F.sequence(start, end),
        )
        .when(
            text.rlike(rf"^{_QUARTER_PATTERN}-{_QUARTER_PATTERN}\z") & (start <= end),
            quarters,
        )
        .when(
            text.rlike(rf"^{_PERIOD_PATTERN}(?:,{_PERIOD_PATTERN})*+\z"),
            F.split(text, ",").cast("array<int>"),
        )
        .otherwise(F.array().cast("array<int>"))
    )


def _quarter_index(quarter: Column) -> Column:
    return F.floor(quarter / 100) * 4 + quarter % 100 - 1
