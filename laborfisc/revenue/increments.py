"""Incremental monthly loads into the stored star schema.

Each load overwrites the fact partitions in its month range and the three small dimensions. Files
for all other months are left untouched, and a single manifest commits the load atomically.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.functions.arithmetic import MONEY_TOTAL_TYPE
from laborfisc.functions.periods import list_months
from laborfisc.revenue import star
from laborfisc.revenue.locations import with_new_states
from laborfisc.sources.lake import Lake

_MONTH_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


def month_span(text: str) -> tuple[int, int]:
    """Parse a range such as '202310-202412' into its start and end months."""
    match = re.fullmatch(f"({_MONTH_PATTERN})-({_MONTH_PATTERN})", text)
    if not match or match[1] > match[2]:
        raise JobError(f"'{text}' is not a span of months such as 202310-202412")
    return int(match[1]), int(match[2])


def load_months(
    lake: Lake,
    returns: DataFrame,
    state_directory: DataFrame,
    start_month: int,
    end_month: int,
) -> None:
    """Overwrite the fact partitions from `start_month` to `end_month` (YYYYMM, inclusive).

    Months that no longer have data are cleared. The star schema is created if it does not exist.
    Existing states keep their surrogate keys, and the time dimension never shrinks. Consecutive
    loads of the same range are recorded as a single load.
    """
    warehouse = lake.bundle("warehouse")
    previous_metadata = (
        warehouse.notes() if warehouse.exists() else {"years": [], "loads": []}
    )
    month_range = [start_month, end_month]
    load_years = range(start_month // 100, end_month // 100 + 1)
    years = sorted({*previous_metadata["years"], *load_years})
    in_range = F.col("ano").isin(*load_years) & F.expr("ano * 100 + mes").between(
        start_month, end_month
    )
    returns = returns.filter(in_range)

    locations = star.location_dimension(returns, state_directory, years)
    if warehouse.exists():
        locations = with_new_states(warehouse.table("dim_localidade"), locations)
    tables = star.build(returns, locations, years, by_month=True)._asdict()
    date_keys = [
        month * 100 + 1
        for month in list_months(load_years)
        if start_month <= month <= end_month
    ]
    loads = _loaded_month_ranges(previous_metadata)
    metadata = {
        "years": years,
        "loads": loads if loads[-1:] == [month_range] else [*loads, month_range],
    }
    warehouse.replace_partitions(tables, star.FACT, "sk_tempo", date_keys, **metadata)


def control_totals(lake: Lake) -> DataFrame:
    """Count and sum stored facts per month, state and tax, with the load that last wrote them."""
    tables = star.load(lake)
    month = F.expr("sk_tempo DIV 100")
    numbered_loads = enumerate(
        _loaded_month_ranges(lake.bundle("warehouse").notes()), 1
    )
    load_no = F.array_max(
        F.array(*[F.when(month.between(*bounds), i) for i, bounds in numbered_loads])
    )
    totals = tables.fato_arrecadacao.groupBy(*star.DIMENSION_KEYS.values()).agg(
        F.count("*").alias("n_facts"),
        F.sum("valor").cast(MONEY_TOTAL_TYPE).alias("total"),
    )
    keys = ("sk_tempo", "sigla_uf", "sk_tributo", "sk_localidade")
    totals_with_state = totals.join(tables.dim_localidade, "sk_localidade")
    return totals_with_state.select(*keys, "n_facts", "total", load_no.alias("load_no"))


def _loaded_month_ranges(metadata: dict) -> list[list[int]]:
    """Return the month range of each previous load. A full build counts as one load."""
    if "loads" in metadata:
        return metadata["loads"]
    return [[min(metadata["years"]) * 100 + 1, max(metadata["years"]) * 100 + 12]]
