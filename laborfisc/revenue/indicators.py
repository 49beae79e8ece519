"""Revenue totals, growth and concentration. Sums ignore null amounts; results are not rounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    growth_pct,
    money_total,
    percent,
    ratio,
)
from laborfisc.operators.ranking import (
    with_position,
    cumulative_share,
    share_of_total,
    top_n,
)


def totals_by(revenue: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue by `keys` into `total` and `total_billions`."""
    totals = revenue.groupBy(*keys).agg(money_total("valor").alias("total"))
    return totals.withColumn("total_billions", ratio("total", F.lit(1e9)))


def matching_tax_amount(substring: str) -> Column:
    """Return the amount if the tax description contains `substring`, otherwise null."""
    return F.when(F.col("descricao").contains(substring), F.col("valor"))


def total_and_growth(
    revenue: DataFrame, base_year: int = 2022, target_year: int = 2023
) -> DataFrame:
    """Return one row with total revenue and growth from `base_year` to `target_year`."""
    base_total = money_total(F.when(F.col("ano") == base_year, F.col("valor")))
    target_total = money_total(F.when(F.col("ano") == target_year, F.col("valor")))
    total = money_total("valor")
    return revenue.agg(
        total.alias("total"),
        ratio(total, F.lit(1e12)).alias("total_trillions"),
        base_total.alias("total_base"),
        target_total.alias("total_target"),
        growth_pct(base_total, target_total).alias("growth_pct"),
    )


def state_share(revenue: DataFrame, count: int = 5) -> DataFrame:
    """Return the top states and their revenue share. The denominator includes null states."""
    shares = totals_by(revenue, "sigla_uf").withColumn(
        "share_pct", share_of_total("total")
    )
    return top_n(_drop_null_states(shares), count, F.desc("total"), "sigla_uf")


def tax_mix(revenue: DataFrame) -> DataFrame:
    """Rank all taxes by descending revenue, with their share of the total."""
    shares = totals_by(revenue, "descricao").withColumn(
        "share_pct", share_of_total("total")
    )
    return with_position(shares, F.desc("total"), "descricao")


def per_capita(revenue: DataFrame, population: DataFrame) -> DataFrame:
    """Compute per capita revenue by state and year; null where the population is missing."""
    totals = totals_by(_drop_null_states(revenue), "sigla_uf", "ano")
    return totals.join(population, ["sigla_uf", "ano"], "left").select(
        "sigla_uf",
        "ano",
        "total",
        "populacao",
        ratio("total", "populacao").alias("per_capita"),
    )


def top_per_capita(
    revenue: DataFrame, population: DataFrame, count: int = 5
) -> DataFrame:
    """Return the state-year pairs with the highest per capita revenue."""
    return top_n(
        per_capita(revenue, population), count, F.desc("per_capita"), "sigla_uf", "ano"
    )


def per_capita_latest(revenue: DataFrame, population: DataFrame) -> DataFrame:
    """Rank all states by per capita revenue in the latest year, even if that year is incomplete."""
    is_latest = F.col("ano") == F.max("ano").over(Window.partitionBy())
    latest = (
        per_capita(revenue, population).withColumn("keep", is_latest).filter("keep")
    )
    return with_position(latest.drop("keep"), F.desc("per_capita"), "sigla_uf")


def monthly_by_state(revenue: DataFrame) -> DataFrame:
    """Sum revenue by month and state."""
    return totals_by(_drop_null_states(revenue), "ano", "mes", "sigla_uf")


def state_growth(
    revenue: DataFrame,
    base_year: int = 2022,
    target_year: int = 2023,
    last_month: int = 12,
    count: int = 5,
) -> DataFrame:
    """Return the top states by growth. `last_month` sets the year-to-date cutoff for both years."""

    def sum_year_to_date(year: int) -> Column:
        in_period = (F.col("ano") == year) & (F.col("mes") <= last_month)
        return F.sum(F.when(in_period, F.zeroifnull("valor"))).cast(MONEY_TOTAL_TYPE)

    growth_by_state = (
        _drop_null_states(revenue)
        .groupBy("sigla_uf")
        .agg(
            sum_year_to_date(base_year).alias("total_base"),
            sum_year_to_date(target_year).alias("total_target"),
        )
        .withColumn("growth_pct", growth_pct("total_base", "total_target"))
    )
    return top_n(growth_by_state, count, F.desc("growth_pct"), "sigla_uf")


def import_share_by_region(revenue: DataFrame) -> DataFrame:
    """Rank regions by import tax as a percentage of their revenue, in descending order."""
    region_shares = (
        revenue.filter(all_not_null("regiao"))
        .groupBy("regiao")
        .agg(
            money_total(matching_tax_amount("IMPORTACAO")).alias("total_import"),
            money_total("valor").alias("total"),
        )
        .withColumn("share_pct", percent("total_import", "total"))
    )
    return with_position(region_shares, F.desc("share_pct"), "regiao")


def pareto_states(
    revenue: DataFrame, limit_pct: float = 55, include_crossing: bool = False
) -> DataFrame:
    """Return the top states whose cumulative revenue share is at most `limit_pct`.

    The result may be empty. `include_crossing` adds the first state that exceeds the limit.
    """
    order_by = [F.desc("total"), F.asc("sigla_uf")]
    totals = totals_by(_drop_null_states(revenue), "sigla_uf").select(
        "sigla_uf", "total"
    )
    ranked = with_position(totals, *order_by).withColumn(
        "share_acumulado", cumulative_share("total", *order_by)
    )
    share = F.col("share_acumulado")
    within_limit = share <= limit_pct
    if include_crossing:
        within_limit = share.isNotNull() & (
            F.lag(share, 1, 0).over(Window.orderBy(*order_by)) <= limit_pct
        )
    return ranked.withColumn("keep", within_limit).filter("keep").drop("keep")


def dominant_tax(revenue: DataFrame, dependence_pct: float = 50) -> DataFrame:
    """Return each state's largest tax and its share of state revenue, ranked by descending share."""
    tax_totals = totals_by(_drop_null_states(revenue), "sigla_uf", "descricao")
    top_taxes = tax_totals.groupBy("sigla_uf").agg(
        F.min_by("descricao", F.struct(-F.col("total"), "descricao")).alias(
            "tributo_dominante"
        ),
        percent(F.max("total"), F.sum("total")).alias("share_pct"),
    )
    is_dependent = F.coalesce(F.col("share_pct") > dependence_pct, F.lit(False))
    return with_position(
        top_taxes.withColumn("dependent", is_dependent), F.desc("share_pct"), "sigla_uf"
    )


def revenue_against_payroll(revenue: DataFrame, links: DataFrame) -> DataFrame:
    """Compare each state's yearly revenue with its formal job count and annualized payroll."""
    join_keys = ["sigla_uf", "ano"]
    tax_totals = revenue.groupBy(*join_keys).agg(
        money_total("valor").alias("total"),
        money_total(matching_tax_amount("IRPF")).alias("total_irpf"),
    )
    payroll = (money_total("valor_remuneracao_media") * 12).cast(MONEY_TOTAL_TYPE)
    employment = links.groupBy(*join_keys).agg(
        F.count("*").alias("n_vinculos"), payroll.alias("payroll")
    )
    return tax_totals.join(employment, join_keys).withColumns(
        {
            "revenue_per_job": ratio("total", "n_vinculos"),
            "irpf_pct_of_payroll": percent("total_irpf", "payroll"),
        }
    )


def _drop_null_states(df: DataFrame) -> DataFrame:
    return df.filter("sigla_uf IS NOT NULL")
