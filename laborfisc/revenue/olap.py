"""OLAP views of revenue.

Slice, dice, roll-up and drill-down follow SQL null semantics: an all-null group sums to null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import MONEY_TOTAL_TYPE, money_total
from laborfisc.functions.periods import month_name


def slice_state_year(
    revenue: DataFrame, state: str = "SP", year: int = 2023
) -> DataFrame:
    """Return monthly revenue for one state and year."""
    filtered_df = revenue.filter((F.col("sigla_uf") == state) & (F.col("ano") == year))
    return _sum_revenue(filtered_df, "mes").select(
        "mes", month_name("mes").alias("nome_mes"), "total"
    )


def dice(
    revenue: DataFrame,
    states: Sequence[str] = ("SP", "RJ"),
    taxes: Sequence[str] = ("irpf", "ipi_fumo"),
) -> DataFrame:
    """Return total revenue for each combination of the given states and taxes."""
    filtered_df = revenue.filter(
        F.col("sigla_uf").isin(*states) & F.col("bk_tributo").isin(*taxes)
    )
    return _sum_revenue(filtered_df, "sigla_uf", "descricao")


def roll_up(revenue: DataFrame) -> DataFrame:
    """Return national revenue by year."""
    return _sum_revenue(revenue, "ano").withColumnRenamed("total", "total_nacional")


def drill_down(revenue: DataFrame, year: int = 2023) -> DataFrame:
    """Return national revenue by month for one year."""
    return _sum_revenue(revenue.filter(F.col("ano") == year), "ano", "mes")


def state_year_pivot(revenue: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per state with `y<year>` columns, null for years without tax returns."""
    year_totals = [
        F.expr(
            f"CAST(sum(zeroifnull(valor)) FILTER (WHERE ano = {year:d}) AS {MONEY_TOTAL_TYPE})"
        )
        for year in years
    ]
    pivoted_df = (
        revenue.filter(all_not_null("sigla_uf")).groupBy("sigla_uf").agg(*year_totals)
    )
    return pivoted_df.toDF("sigla_uf", *[f"y{year}" for year in years])


def region_subtotals(revenue: DataFrame) -> DataFrame:
    """Return state, region, year and grand totals. `level` separates subtotals from null groups."""
    level = F.expr(
        "CASE WHEN grouping(ano) = 1 THEN 'all' WHEN grouping(regiao) = 1 THEN 'year'"
        " WHEN grouping(sigla_uf) = 1 THEN 'region' ELSE 'state' END"
    )
    keys = ["ano", "regiao", "sigla_uf"]
    totals = revenue.rollup(*keys).agg(
        level.alias("level"), money_total("valor").alias("total")
    )
    return totals.select("level", *keys, "total")


def _sum_revenue(revenue: DataFrame, *keys: str) -> DataFrame:
    return revenue.groupBy(*keys).agg(
        F.sum("valor").cast(MONEY_TOTAL_TYPE).alias("total")
    )
