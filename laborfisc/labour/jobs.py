"""Entry points for the labour market jobs.

Every job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that
write output take a `lake_dir` and return the data read back from storage; if it is omitted, they
use a new directory under `spark.checkpoint.dir`. A gold table is built from its silver table if
that exists in `lake_dir`, otherwise from the full source. Summaries read the gold tables in
`lake_dir` if it is given, otherwise they compute them from the full source.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.errors import IntegrityError, MissingInputError
from laborfisc.labour import (
    equity,
    flows,
    gold,
    households,
    imputation,
    late,
    layers,
    models,
    reports,
    silver,
)
from laborfisc.labour.collect import (
    CensusCubeCollector,
    BronzeCollector,
    RegisterCollector,
    Scope,
    SurveyCubeCollector,
    load_report,
)
from laborfisc.labour.inputs import (
    active_links,
    read_extract_lines,
    movements,
    read_survey_cells,
)
from laborfisc.operators.stacking import union_by_name, union_with_label
from laborfisc.session import run_concurrently
from laborfisc.sources import cubes
from laborfisc.sources.extracts import get_rejected_rows
from laborfisc.sources.lake import Lake
from laborfisc.sources.landing import require_complete
from laborfisc.sources.schemas import EXTRACTS, LINK_EXTRACT, MOVEMENT_EXTRACT
from laborfisc.sources.tables import read_source, require_rows

# Bronze


def collect_movements(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Ingest the hires and separations in scope as yearly CSV files, loading only missing years."""
    return _collect_and_read(
        RegisterCollector(Lake(spark, lake_dir), "movements", scope), source_dir
    )


def collect_active_links(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Ingest links active at year end as yearly CSV files. Reruns load newly published years."""
    return _collect_and_read(
        RegisterCollector(Lake(spark, lake_dir), "links", scope), source_dir
    )


def collect_registers(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Start or resume ingestion of both registers and report each year's status and row count."""
    lake = Lake(spark, lake_dir)
    collectors = [RegisterCollector(lake, source, scope) for source in EXTRACTS]
    load_results = run_concurrently(
        spark, [partial(collector.collect, source_dir) for collector in collectors]
    )
    return union_by_name(map(load_report, collectors, load_results))


def collect_trial_run(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
    cap: int = 500,
    year: int | None = None,
) -> DataFrame:
    """Ingest up to `cap` movements per year, or for one `year`, for cheap downstream test runs."""
    trial_scope = replace(
        scope, rows_per_year=cap, years=scope.years if year is None else [year]
    )
    return collect_movements(spark, source_dir, lake_dir, trial_scope)


def collect_survey_cubes(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Ingest the raw household survey cells in scope as JSON, by cube."""
    pages = _collect_and_read(
        SurveyCubeCollector(Lake(spark, lake_dir), scope), source_dir
    )
    return cubes.page_cells(pages).select(
        "file_id",
        "pos",
        "tabela_id",
        "territorio",
        "periodo",
        "variavel",
        "sexo_cod",
        "v",
    )


def collect_census_cubes(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Ingest the raw census cells as JSON, at the geographic level in each cube's metadata."""
    pages = _collect_and_read(
        CensusCubeCollector(Lake(spark, lake_dir), scope), source_dir
    )
    return cubes.page_cells(pages).select(
        "file_id", "pos", "tabela_id", "nivel", "uf_cod", "variavel", "sexo_cod", "v"
    )


# Silver


def silver_movements(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all hires and separations to silver, with decoded sex and an age band."""
    movements_df = read_source(spark, source_dir, "movements").select(
        *MOVEMENT_EXTRACT.names
    )
    table = Lake(spark, lake_dir).silver("movements")
    return table.replace(silver.normalize_movements(movements_df), ["ano"])


def silver_links(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all active employment links to silver, with decoded sex and an age band."""
    links = silver.active(read_source(spark, source_dir, "links")).select(
        *LINK_EXTRACT.names
    )
    return (
        Lake(spark, lake_dir)
        .silver("links")
        .replace(silver.normalize_links(links), ["ano"])
    )


def silver_survey(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cells of all household survey cubes to a single typed silver table."""
    files = cubes.filter_files_by_name(
        read_source(spark, source_dir, "cube_files"), cubes.SURVEY
    )
    cells = cubes.page_cells(
        cubes.parse_pages(require_rows(files, "household-survey file"))
    )
    return (
        Lake(spark, lake_dir).silver("survey").replace(silver.normalize_survey(cells))
    )


def silver_movements_from_csv(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build silver movements from bronze CSV files of any layout, quarantining invalid lines.

    Files are read from `csv_dir` if given, otherwise from the `bronze_files` source table.
    """
    parsed_df = read_extract_lines(spark, source_dir, "movements", csv_dir)
    lake = Lake(spark, lake_dir)
    return silver.store_extracts(
        lake, "movements", parsed_df, silver.normalize_movements
    )


def silver_links_from_csv(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build silver links from bronze CSV files of any layout, quarantining invalid lines.

    Files are read from `csv_dir` if given, otherwise from the `bronze_files` source table.
    """
    parsed_df = read_extract_lines(spark, source_dir, "links", csv_dir)
    return silver.store_extracts(
        Lake(spark, lake_dir), "links", parsed_df, silver.normalize_links
    )


def rejected_csv_lines(
    spark: SparkSession, source_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Return the registers' bronze CSV lines that the silver load would reject, with the reason.

    A register with no files is skipped. The job fails only if neither register has any.
    """
    rejects_by_register, missing_input_errors = {}, []
    for register in EXTRACTS:
        try:
            rejects_by_register[register] = get_rejected_rows(
                read_extract_lines(spark, source_dir, register, csv_dir)
            )
        except MissingInputError as error:
            missing_input_errors.append(str(error))
    if not rejects_by_register:
        raise MissingInputError("; ".join(dict.fromkeys(missing_input_errors)))
    return union_with_label("source", rejects_by_register)


# Gold


def wage_gap_by_state(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    variable: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write men's and women's mean survey earnings and the wage gap, by state and quarter.

    All cube variables are averaged unless `variable` is set, e.g. '8101' for usual earnings. Silver
    has no variable column, so setting it always reads from the source. If either sex is missing
    from the entire input, the job logs a warning, or raises `IntegrityError` if `strict` is set.
    """
    lake = Lake(spark, lake_dir)
    if not variable and layers.has_silver_for(lake, "wage_gap_by_state"):
        gaps = layers.gold_from_silver(lake, "wage_gap_by_state")
    else:
        gaps = _compute_state_gaps(spark, source_dir, variable)
    if strict and (missing_sexes := gold.find_missing_sexes(gaps)):
        raise IntegrityError(f"There are no earnings for {' or '.join(missing_sexes)}")
    stored_df = gold.store(lake, "wage_gap_by_state", gaps)
    gold.warn_if_sex_missing(stored_df)
    return stored_df


def female_share_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the female share at each education level from the household survey."""
    return gold.compute_female_share_by_education(
        read_survey_cells(spark, source_dir, codes.EDUCATION_CUBE_ID)
    )


def wage_gap_by_education(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write the wage gap by state, year and education level. The survey cube is optional.

    When building from silver, the job uses the survey cube ingested for `scope`.
    """

    def build_from_source() -> DataFrame:
        cells = read_survey_cells(
            spark, source_dir, codes.EDUCATION_CUBE_ID, required=False
        )
        return gold.compute_wage_gap_by_education(
            active_links(spark, source_dir), cells
        )

    return _store_gold(
        Lake(spark, lake_dir), "wage_gap_by_education", build_from_source, scope
    )


def wage_gap_by_sector(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write job counts, wages, each sex's share and the wage gap by state, year and sector."""
    return _store_gold(
        Lake(spark, lake_dir),
        "wage_gap_by_sector",
        lambda: gold.wage_gap_by_sector(active_links(spark, source_dir)),
    )


def occupation_distribution(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write job counts, wages and each sex's share by year, state and occupation."""
    return _store_gold(
        Lake(spark, lake_dir),
        "occupation_distribution",
        lambda: gold.occupation_distribution(active_links(spark, source_dir)),
    )


def job_flow_balance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write monthly hires, separations, net jobs and hiring wages by state, sex and age band."""
    return _store_gold(
        Lake(spark, lake_dir),
        "job_flow_balance",
        lambda: gold.job_flow_balance(movements(spark, source_dir)),
    )


def labour_consolidated(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write one table of job stock, wages, wage gap and job flow for ad hoc analysis."""
    consolidated_df = flows.build_labour_consolidated(
        active_links(spark, source_dir), movements(spark, source_dir)
    )
    return Lake(spark, lake_dir).gold("labour_consolidated").replace(consolidated_df)


def labour_quarterly_panel(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a quarterly panel of formal job stock, wages, wage gap, job flow and informality."""
    panel_df = flows.build_quarterly_panel(
        active_links(spark, source_dir),
        movements(spark, source_dir),
        informality_rate(spark, source_dir),
        read_source(spark, source_dir, "state_directory"),
    )
    return Lake(spark, lake_dir).gold("labour_quarterly_panel").replace(panel_df)


def merge_late_declarations(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    batch: str = "late",
    rebuild: bool = False,
) -> DataFrame:
    """Merge the source's late declarations into the job flow table, idempotently per `batch`.

    On-time declarations are read only to initialize a missing table. `rebuild` overwrites the table
    with the source's on-time and late rows in a single commit, discarding all other batches.
    """
    movements_df = movements(spark, source_dir)
    is_late = F.col("indicador_fora_prazo").eqNullSafe(1)
    on_time_df = movements_df.filter(~is_late)
    late_df = movements_df.filter(is_late)
    table = Lake(spark, lake_dir).table("live/job_flow_totals")
    if rebuild:
        return late.build_restatement(
            late.rebuild_flow_table(table, on_time_df, late_df, batch)
        )
    if not table.exists():
        late.initialize_flow_table(table, on_time_df)
    return late.build_restatement(late.merge_late_movements(table, late_df, batch))


# Summaries of gold tables


def largest_wage_gaps(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return the state-quarters with the largest wage gaps in the household survey."""
    return reports.largest_wage_gaps(
        _load_or_build_gold(spark, source_dir, lake_dir, "wage_gap_by_state"), count
    )


def wage_gap_trend(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build each state's quarterly wage gap time series, with chart labels."""
    return reports.build_wage_gap_trend(
        _load_or_build_gold(spark, source_dir, lake_dir, "wage_gap_by_state")
    )


def annual_job_balance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute net job creation by year, state and sex."""
    return reports.annual_job_balance(
        _load_or_build_gold(spark, source_dir, lake_dir, "job_flow_balance")
    )


def education_summary(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Average wages and the wage gap per education level across states and years."""
    return reports.summarize_education_gaps(
        _load_or_build_gold(spark, source_dir, lake_dir, "wage_gap_by_education")
    )


def sector_female_summary(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Average the female share, female wage and wage gap per sector across states and years."""
    return reports.summarize_women_by_sector(
        _load_or_build_gold(spark, source_dir, lake_dir, "wage_gap_by_sector")
    )


def sector_gap_ranking(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank sectors by descending wage gap."""
    return reports.rank_sectors_by_wage_gap(
        sector_female_summary(spark, source_dir, lake_dir)
    )


def share_gap_regression(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of sector wage gap on female employment share."""
    return reports.fit_share_gap_regression(
        sector_female_summary(spark, source_dir, lake_dir)
    )


# Additional indicators


def wage_gap_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the wage gap by state, year and age band."""
    return gold.wage_gap_by_age(active_links(spark, source_dir))


def informality_rate(
    spark: SparkSession,
    source_dir: str,
    employed: str = codes.EMPLOYED_VARIABLE,
    informal: str = codes.INFORMAL_VARIABLE,
) -> DataFrame:
    """Compute the share of informal workers among the employed, by state, quarter and sex."""
    cells = read_survey_cells(spark, source_dir, codes.LABOUR_FORCE_CUBE_ID)
    return households.informality_rate(cells, employed, informal)


def census_by_sex(
    spark: SparkSession, source_dir: str, year: int = codes.CENSUS_YEAR
) -> DataFrame:
    """Pivot the census occupation, industry and earnings figures by sex."""
    files = read_source(spark, source_dir, "cube_files")
    pages = cubes.parse_pages(
        cubes.filter_files_by_name(files, cubes.CENSUS, codes.CENSUS_CUBE_IDS)
    )
    return households.pivot_census_by_sex(cubes.page_cells(pages), year)


def town_labour_profile(
    spark: SparkSession, source_dir: str, year: int = codes.CENSUS_YEAR
) -> DataFrame:
    """Join census earnings to the year's formal jobs, wages and net hires by municipality and sex."""
    files = read_source(spark, source_dir, "cube_files")
    pages = cubes.parse_pages(
        cubes.filter_files_by_name(files, cubes.CENSUS, [codes.CENSUS_EARNINGS_CUBE_ID])
    )
    return flows.build_municipality_profile(
        active_links(spark, source_dir).filter(F.col("ano") == year),
        movements(spark, source_dir).filter(F.col("ano") == year),
        households.get_municipality_earnings(cubes.page_cells(pages), year),
    )


# Stock and flow


def stock_flow_extension(
    spark: SparkSession, source_dir: str, years: Sequence[int] = Scope.years
) -> DataFrame:
    """Roll the yearly job stock forward into unpublished years using net hires."""
    links = active_links(spark, source_dir)
    return flows.stock_flow_extension(links, movements(spark, source_dir), years)


def sector_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yearly employee turnover by sector and sex."""
    return flows.compute_sector_turnover(
        active_links(spark, source_dir), movements(spark, source_dir)
    )


def hiring_wage_against_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare hiring wages with prior-year wages for the same occupation and municipality."""
    links = active_links(spark, source_dir)
    return flows.hiring_wage_against_stock(links, movements(spark, source_dir))


# Pay equity


def occupation_gap_ranking(
    spark: SparkSession, source_dir: str, count: int = 20, min_per_sex: int = 5
) -> DataFrame:
    """Return the occupations with the largest nationwide wage gaps for each year."""
    return equity.occupation_gap_ranking(
        active_links(spark, source_dir), count, min_per_sex
    )


def occupational_segregation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute occupational segregation between men and women, by state and year."""
    return equity.compute_occupational_segregation(active_links(spark, source_dir))


def wage_position_in_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each worker's wage within their occupation and year."""
    return equity.wage_position_in_occupation(active_links(spark, source_dir))


def female_share_by_wage_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the female share of each national wage decile, by year."""
    return equity.compute_female_share_by_wage_decile(active_links(spark, source_dir))


def wage_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper wage percentiles by state, year and sex."""
    return equity.compute_wage_percentiles(active_links(spark, source_dir))


# Models


def reweighted_wage_gap(
    spark: SparkSession, source_dir: str, sweeps: int = 20
) -> DataFrame:
    """Compute the yearly wage gap after raking women to men's age, education and sector margins."""
    return models.compute_reweighted_wage_gap(active_links(spark, source_dir), sweeps)


def fixed_effects_wage_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the wage gap with detailed occupation, industry, state and year fixed effects."""
    return models.estimate_fixed_effects_wage_gap(active_links(spark, source_dir))


def wage_equation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a pooled wage equation for the male premium, controlling for age, education and sector."""
    return models.fit_wage_equation(active_links(spark, source_dir))


def wage_gap_decomposition(
    spark: SparkSession, source_dir: str, min_per_sex: int = 30
) -> DataFrame:
    """Decompose each state's wage gap into explained (age and education) and unexplained parts."""
    return models.decompose_wage_gap(active_links(spark, source_dir), min_per_sex)


def impute_missing_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing and zero wages, using the latest year as the model's test set."""
    return imputation.impute_missing_wages(
        silver.active(read_source(spark, source_dir, "links"))
    )


def occupation_clusters(
    spark: SparkSession, source_dir: str, count: int = 6, min_links: int = 10
) -> DataFrame:
    """Cluster occupations by female share, wage and education."""
    return models.cluster_occupations(active_links(spark, source_dir), count, min_links)


def _store_gold(
    lake: Lake,
    name: str,
    build_from_source: Callable[[], DataFrame],
    scope: Scope = Scope(),
) -> DataFrame:
    scoped_lake = scope.layers_in(lake)
    if layers.has_silver_for(scoped_lake, name):
        return gold.store(scoped_lake, name, layers.gold_from_silver(lake, name, scope))
    return gold.store(scoped_lake, name, build_from_source())


def _collect_and_read(collector: BronzeCollector, source_dir: str) -> DataFrame:
    require_complete(collector.landing.path, collector.collect(source_dir))
    return collector.read()


def _load_or_build_gold(
    spark: SparkSession, source_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    if lake_dir:
        return Lake(spark, lake_dir).gold(name).read()
    builders = {
        "wage_gap_by_state": lambda: _compute_state_gaps(spark, source_dir),
        "wage_gap_by_education": lambda: gold.education_gaps(
            active_links(spark, source_dir)
        ),
        "wage_gap_by_sector": lambda: gold.wage_gap_by_sector(
            active_links(spark, source_dir)
        ),
        "job_flow_balance": lambda: gold.job_flow_balance(movements(spark, source_dir)),
    }
    return builders[name]()


def _compute_state_gaps(
    spark: SparkSession, source_dir: str, variable: str | None = None
) -> DataFrame:
    cells = read_survey_cells(spark, source_dir, codes.EARNINGS_CUBE_ID)
    if variable:
        cells = cells.filter(F.col("variavel") == variable)
    return gold.wage_gap_by_state(silver.normalize_survey(cells))
