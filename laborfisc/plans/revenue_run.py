"""The tax-revenue warehouse pipeline, from source tables to published tables and stored reports."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.operators.stacking import row_counts, union_with_label
from laborfisc.revenue import indicators, olap, seasonality, star
from laborfisc.revenue.jobs import (
    NAMESPACE,
    build_revenue_warehouse,
    model_revenue,
    stage_revenue,
)
from laborfisc.revenue.staging import YEARS, extraction_metadata
from laborfisc.session import run_concurrently
from laborfisc.sources.lake import Lake
from laborfisc.sources.scratch import materialize
from laborfisc.sources.tables import read_source

Report = Callable[[DataFrame], DataFrame]

# Key columns that uniquely identify a row in each standard report.
REPORT_KEYS = {
    "olap_slice": ("mes",),
    "olap_dice": ("sigla_uf", "descricao"),
    "olap_rollup": ("ano",),
    "olap_drilldown": ("ano", "mes"),
    "kpi_total_and_growth": (),
    "kpi_state_share": ("sigla_uf",),
    "kpi_tax_mix": ("descricao",),
    "kpi_per_capita": ("sigla_uf", "ano"),
    "monthly_by_state": ("ano", "mes", "sigla_uf"),
    "state_growth": ("sigla_uf",),
    "import_share_by_region": ("regiao",),
    "excise_seasonality": ("ano", "mes", "descricao"),
    "pareto_states": ("sigla_uf",),
    "beverage_monthly_weight": ("ano", "mes"),
    "beverage_season_contrast": (),
    "dominant_tax": ("sigla_uf",),
    "month_concentration": ("ano", "mes"),
    "tax_volatility": ("descricao",),
}


def standard_reports(population: DataFrame, year: int) -> dict[str, Report]:
    """Return the standard report functions by name.

    Single-year reports use `year`; growth reports compare it with the previous year.
    """
    growth_kwargs = {"base_year": year - 1, "target_year": year}
    return {
        "olap_slice": partial(olap.slice_state_year, year=year),
        "olap_dice": olap.dice,
        "olap_rollup": olap.roll_up,
        "olap_drilldown": partial(olap.drill_down, year=year),
        "kpi_total_and_growth": partial(indicators.total_and_growth, **growth_kwargs),
        "kpi_state_share": indicators.state_share,
        "kpi_tax_mix": indicators.tax_mix,
        "kpi_per_capita": partial(indicators.top_per_capita, population=population),
        "monthly_by_state": indicators.monthly_by_state,
        "state_growth": partial(indicators.state_growth, **growth_kwargs),
        "import_share_by_region": indicators.import_share_by_region,
        "excise_seasonality": seasonality.excise_seasonality,
        "pareto_states": indicators.pareto_states,
        "beverage_monthly_weight": seasonality.beverage_monthly_weight,
        "beverage_season_contrast": seasonality.beverage_season_contrast,
        "dominant_tax": indicators.dominant_tax,
        "month_concentration": seasonality.month_concentration,
        "tax_volatility": seasonality.tax_volatility,
    }


def store_reports(
    lake: Lake, tables: star.Star, reports: dict[str, Report]
) -> dict[str, DataFrame]:
    """Overwrite the reports, reusing monthly totals so the fact table is scanned only once."""
    totals_df = materialize(star.monthly_totals(tables))

    def write_report(name: str) -> DataFrame:
        return lake.table(f"reports/{name}").replace(reports[name](totals_df))

    return dict(
        zip(
            reports,
            run_concurrently(
                lake.spark, [partial(write_report, name) for name in reports]
            ),
        )
    )


def revenue_full_run(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    years: Sequence[int] = YEARS,
    namespace: str = NAMESPACE,
    report_year: int = 2023,
) -> DataFrame:
    """Extract revenue data, write and publish the star schema, and write the reports.

    Returns the row count of every stored table and report. A rerun overwrites them all.
    """
    lake = Lake(spark, lake_dir)
    reports = standard_reports(
        read_source(spark, source_dir, "population"), report_year
    )
    metadata = extraction_metadata(spark, source_dir, years)
    tables = star.store(
        model_revenue(spark, source_dir, years, by_month=True), lake, **metadata
    )
    _, stored_reports = run_concurrently(
        spark,
        [
            partial(
                star.publish, tables, lake, namespace, datetime.now(UTC), "revenue_wide"
            ),
            partial(store_reports, lake, tables, reports),
        ],
    )
    datasets = {
        ("table", "dim_tempo"): tables.dim_tempo,
        ("table", "dim_localidade"): tables.dim_localidade,
        ("table", "dim_tributo"): tables.dim_tributo,
        ("table", "fato"): tables.fato_arrecadacao,
    } | {("report", name): report_df for name, report_df in stored_reports.items()}
    return row_counts(["kind", "dataset"], datasets)


def reports_from_stored_warehouse(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    reports: Sequence[str] = tuple(REPORT_KEYS),
    report_year: int = 2023,
) -> DataFrame:
    """Compute all metrics of the selected standard reports from the star schema in `lake_dir`.

    Only the population table is read from the source. If `lake_dir` is omitted, the source is first
    staged in a new lake and the star schema is built from that extract. To get a single report with
    its own columns and parameters, pass `lake_dir` to that report's job.
    """
    if not reports or not set(reports) <= REPORT_KEYS.keys():
        raise JobError(f"Choose one or more of the reports {', '.join(REPORT_KEYS)}")
    lake = Lake(spark, lake_dir)
    if lake_dir is None:
        stage_revenue(spark, source_dir, lake.root)
        build_revenue_warehouse(spark, source_dir, lake.root, from_staging=True)
    population = read_source(
        spark, source_dir, "population", "kpi_per_capita" in reports
    )
    builders = standard_reports(population, report_year)
    totals_df = materialize(star.monthly_totals(star.load(lake)))
    metrics = {
        name: _unpivot_metrics(builders[name](totals_df), REPORT_KEYS[name])
        for name in reports
    }
    return union_with_label("report", metrics)


def _unpivot_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a report's decimal and double columns to long format, keeping nulls."""
    metric_cols = [
        name for name, dtype in df.dtypes if dtype.startswith(("decimal", "double"))
    ]
    row_key = F.concat_ws("|", *keys) if keys else F.lit("all")
    wide_df = df.select(
        row_key.alias("row_key"), *[F.col(c).cast("double") for c in metric_cols]
    )
    return wide_df.unpivot("row_key", metric_cols, "measure", "value")
