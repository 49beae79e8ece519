"""Entry points for the tax revenue jobs.

Every job takes a Spark session and the source directory, and returns its result. Jobs that write
data take a `lake_dir` and return the data read back from it; if it is omitted, they use a new
directory under `spark.checkpoint.dir`. Reports read the star schema stored in `lake_dir`, so they
stay consistent with the warehouse even if the source changes; if it is omitted, they aggregate the
source directly.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from laborfisc.labour.inputs import active_links
from laborfisc.operators.merge import upsert
from laborfisc.revenue import (
    increments,
    indicators,
    locations,
    olap,
    seasonality,
    staging,
    star,
)
from laborfisc.revenue.staging import (
    STATE_MONTH,
    YEARS,
    extraction_metadata,
    read_returns,
)
from laborfisc.revenue.totals import RevenueTotals
from laborfisc.sources.lake import Lake
from laborfisc.sources.tables import read_source

NAMESPACE = "revenue_warehouse"
STAGING_TABLE = "staging/revenue"

QUARTERLY_REVENUE_BY_REGION = """
    SELECT l.regiao, t.trimestre, x.descricao, sum(f.valor) AS total, count(f.valor) AS n_amounts
    FROM fato_arrecadacao f
    JOIN dim_tempo t USING (sk_tempo)
    JOIN dim_localidade l USING (sk_localidade)
    JOIN dim_tributo x USING (sk_tributo)
    WHERE t.ano = :ano
    GROUP BY l.regiao, t.trimestre, x.descricao
"""


# Warehouse


def stage_revenue(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Stage the tax returns with state name and region, recording extraction source and time."""
    staged = staging.stage(
        read_returns(spark, source_dir, years), _read_state_directory(spark, source_dir)
    )
    table = Lake(spark, lake_dir).table(STAGING_TABLE)
    return table.replace(staged, **extraction_metadata(spark, source_dir, years))


def model_revenue(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = YEARS,
    by_month: bool = False,
) -> star.Star:
    """Build the star schema from the sources. Set `by_month` if the fact table will be written."""
    returns = read_returns(spark, source_dir, years)
    location_dim = star.location_dimension(
        returns, _read_state_directory(spark, source_dir), years
    )
    return star.build(returns, location_dim, years, by_month)


def build_revenue_warehouse(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    from_staging: bool = False,
) -> DataFrame:
    """Write the fact table and its time, location and tax dimensions, and return the facts.

    With `from_staging`, read the output of `stage_revenue` in `lake_dir` instead of the source.
    """
    lake = Lake(spark, lake_dir)
    if from_staging:
        staging_table = lake.table(STAGING_TABLE)
        returns = staging.filter_years(staging_table.read(), years)
        tables = star.build(
            returns, star.location_dimension(returns, None, years), years, True
        )
        metadata = {
            key: staging_table.notes()[key] for key in ("origin", "extracted_at")
        }
        metadata["years"] = list(years)
    else:
        tables = model_revenue(spark, source_dir, years, by_month=True)
        metadata = extraction_metadata(spark, source_dir, years)
    return star.facts_with_state(star.store(tables, lake, **metadata))


def load_revenue_increment(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    loads: Sequence[str] = ("201601-202312", "202310-202412"),
) -> DataFrame:
    """Load month ranges into the stored star schema in order and return its control totals.

    Each load overwrites only the fact partitions in its range. By default the closed years are
    loaded first, then their last quarter is reloaded together with the open year.
    """
    lake = Lake(spark, lake_dir)
    returns = read_source(spark, source_dir, "revenue_wide")
    for start_month, end_month in list(map(increments.month_span, loads)):
        increments.load_months(
            lake,
            returns,
            _read_state_directory(spark, source_dir),
            start_month,
            end_month,
        )
    return increments.control_totals(lake)


def publish_revenue_warehouse(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    namespace: str = NAMESPACE,
    loaded_at: datetime | None = None,
    origin: str = "revenue_wide",
) -> DataFrame:
    """Publish the dimensions and sanitized facts as catalog tables for BI tools; return the facts.

    `loaded_at` and `origin` populate the audit columns. `loaded_at` defaults to the current UTC
    time; a scheduler should pass its run timestamp so that retries are idempotent.
    """
    tables = model_revenue(spark, source_dir, years, by_month=True)
    loaded_at = loaded_at or datetime.now(UTC)
    published = star.publish(
        tables, Lake(spark, lake_dir), namespace, loaded_at, origin
    )
    return star.facts_with_state(published, "dt_carga", "origem_extracao")


def dim_location(
    spark: SparkSession, source_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Build the initial location dimension from the states that have tax returns."""
    returns = read_returns(spark, source_dir, years)
    return star.location_dimension(
        returns, _read_state_directory(spark, source_dir), years
    )


def revenue_denormalized(
    spark: SparkSession, source_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Denormalize the fact table and its three dimensions into one flat table."""
    return star.denormalize(model_revenue(spark, source_dir, years))


def warehouse_sql(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    query: str = QUARTERLY_REVENUE_BY_REGION,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the star schema in `lake_dir`, or one built from the source if omitted.

    The default query returns 2023 revenue by region, quarter and tax.
    """
    tables = _load_or_build_star(spark, source_dir, lake_dir)
    return star.run_sql(
        tables, query, {"ano": 2023} if parameters is None else parameters
    )


def warehouse_integrity(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check referential integrity: every fact must match exactly one row in each dimension.

    Reads the star schema from `lake_dir` if given, otherwise builds it from the source.
    """
    return star.integrity_report(_load_or_build_star(spark, source_dir, lake_dir))


def location_history_merge(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge state directory snapshots into the SCD Type 2 location history, creating it if needed.

    All merged snapshots are retained in a separate table so that late-arriving ones are applied in
    date order. An existing snapshot for a given state and date is never overwritten.
    """
    lake = Lake(spark, lake_dir)
    history_table = lake.table("location_history")
    snapshot_table = lake.table("location_sightings")
    snapshots = _read_state_snapshots(spark, source_dir)
    if not history_table.exists():
        history_table.replace(
            locations.build_initial_versions(
                staging.states(_read_state_directory(spark, source_dir))
            )
        )
    if snapshot_table.exists():
        snapshots = upsert(
            snapshots, snapshot_table.read(), ["sigla_uf", "data_inicio"]
        )
    return history_table.replace(
        locations.build_scd2_history(
            snapshot_table.replace(snapshots), history_table.read()
        )
    )


def revenue_by_location_version(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Sum yearly revenue by each state's point-in-time name and region."""
    if lake_dir:
        history = Lake(spark, lake_dir).table("location_history").read()
    else:
        history = locations.build_scd2_history(_read_state_snapshots(spark, source_dir))
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes(*STATE_MONTH)
    return locations.revenue_by_version(revenue, history)


# OLAP


def olap_slice(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    state: str = "SP",
    year: int = 2023,
) -> DataFrame:
    """Return monthly revenue for the given state and year."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, [year]).all_taxes(*STATE_MONTH)
    return olap.slice_state_year(revenue, state, year)


def olap_dice(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    states: Sequence[str] = ("SP", "RJ"),
    taxes: Sequence[str] = ("irpf", "ipi_fumo"),
) -> DataFrame:
    """Return revenue for the selected states and taxes."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax(
        "sigla_uf", taxes=taxes
    )
    return olap.dice(revenue, states, taxes)


def olap_rollup(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Return national revenue by year."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes("ano")
    return olap.roll_up(revenue)


def olap_drilldown(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Return national revenue by month for the given year."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, [year]).all_taxes("ano", "mes")
    return olap.drill_down(revenue, year)


def state_year_pivot(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Pivot revenue to one row per state and one column per year."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes(
        "sigla_uf", "ano"
    )
    return olap.state_year_pivot(revenue, years)


def region_subtotals(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Return revenue by state, with region and year subtotals and a grand total."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes(
        "sigla_uf", "regiao", "ano"
    )
    return olap.region_subtotals(revenue)


# Indicators


def kpi_total_and_growth(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    base_year: int = 2022,
    target_year: int = 2023,
) -> DataFrame:
    """Compute total revenue and growth from `base_year` to `target_year`."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes("ano")
    return indicators.total_and_growth(revenue, base_year, target_year)


def kpi_state_share(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    count: int = 5,
) -> DataFrame:
    """Return the top states by revenue and their shares of the national total."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes("sigla_uf")
    return indicators.state_share(revenue, count)


def kpi_tax_mix(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Rank taxes by revenue, with their shares of the total."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax("ano")
    return indicators.tax_mix(revenue)


def kpi_per_capita(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    count: int = 5,
) -> DataFrame:
    """Return the state-year pairs with the highest per capita revenue."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes(
        "sigla_uf", "ano"
    )
    return indicators.top_per_capita(
        revenue, read_source(spark, source_dir, "population"), count
    )


def per_capita_latest(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Rank all states by per capita revenue in the latest year."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes(
        "sigla_uf", "ano"
    )
    return indicators.per_capita_latest(
        revenue, read_source(spark, source_dir, "population")
    )


def monthly_by_state(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Return the monthly revenue time series for each state."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes(*STATE_MONTH)
    return indicators.monthly_by_state(revenue)


def state_growth(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    base_year: int = 2022,
    target_year: int = 2023,
    last_month: int = 12,
    count: int = 5,
) -> DataFrame:
    """Return the top states by revenue growth from `base_year` to `target_year`."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes(*STATE_MONTH)
    return indicators.state_growth(revenue, base_year, target_year, last_month, count)


def import_share_by_region(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Compute import tax as a percentage of each region's revenue."""
    totals = RevenueTotals(spark, source_dir, lake_dir, years)
    revenue = totals.all_taxes("sigla_uf", "regiao", apart=["imposto_importacao"])
    return indicators.import_share_by_region(revenue)


def pareto_states(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    limit_pct: float = 55,
    include_crossing: bool = False,
) -> DataFrame:
    """Return the top states up to a cumulative revenue share of `limit_pct`."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes("sigla_uf")
    return indicators.pareto_states(revenue, limit_pct, include_crossing)


def dominant_tax(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Return each state's largest tax and its share of state revenue."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax("sigla_uf")
    return indicators.dominant_tax(revenue)


def revenue_against_payroll(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Compare each state's yearly revenue with its formal job count and payroll."""
    totals = RevenueTotals(spark, source_dir, lake_dir, years)
    revenue = totals.all_taxes("sigla_uf", "ano", apart=["irpf"])
    return indicators.revenue_against_payroll(revenue, active_links(spark, source_dir))


# Seasonality


def month_concentration(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Sum revenue per month, and per calendar month across all years."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).all_taxes("ano", "mes")
    return seasonality.month_concentration(revenue)


def excise_seasonality(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    goods: Sequence[str] = seasonality.EXCISE_GOODS,
) -> DataFrame:
    """Return monthly national excise revenue, by default for vehicles, beverages and tobacco."""
    taxes = seasonality.taxes_for_goods(goods)
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax(
        "ano", "mes", taxes=taxes
    )
    return seasonality.excise_seasonality(revenue, goods)


def beverage_monthly_weight(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Compute the beverage tax's share of each month's revenue, labelled by season."""
    totals = RevenueTotals(spark, source_dir, lake_dir, years)
    revenue = totals.all_taxes("ano", "mes", apart=["ipi_bebidas"])
    return seasonality.beverage_monthly_weight(revenue)


def beverage_season_contrast(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Compare the beverage tax's mean revenue share in summer and winter."""
    totals = RevenueTotals(spark, source_dir, lake_dir, years)
    revenue = totals.all_taxes("ano", "mes", apart=["ipi_bebidas"])
    return seasonality.beverage_season_contrast(revenue)


def tax_volatility(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    count: int = 5,
) -> DataFrame:
    """Return the taxes whose monthly amounts per state vary most relative to their mean."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax(*STATE_MONTH)
    return seasonality.tax_volatility(revenue, count)


def tax_seasonal_index(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Compute the seasonal index, relative to trend, for each tax and calendar month."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax("ano", "mes")
    return seasonality.tax_seasonal_index(revenue)


def revenue_year_to_date(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Compare year-to-date and rolling 12-month revenue with the prior year, per state and tax."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax(*STATE_MONTH)
    return seasonality.year_to_date(revenue, min(years))


def revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Forecast the latest year's monthly revenue per state and tax from the preceding years."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax(*STATE_MONTH)
    return seasonality.forecast(revenue, max(years))


def forecast_backtest(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    year: int = 2023,
) -> DataFrame:
    """Compare each tax's forecast error in a holdout year with a seasonal naive baseline."""
    revenue = RevenueTotals(spark, source_dir, lake_dir, years).each_tax(*STATE_MONTH)
    return seasonality.backtest(revenue, year)


def _load_or_build_star(
    spark: SparkSession, source_dir: str, lake_dir: str | None
) -> star.Star:
    return (
        star.load(Lake(spark, lake_dir))
        if lake_dir
        else model_revenue(spark, source_dir)
    )


def _read_state_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "state_directory")


def _read_state_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    states = staging.states(_read_state_directory(spark, source_dir))
    return locations.combine_snapshots(
        states, read_source(spark, source_dir, "state_snapshots")
    )
