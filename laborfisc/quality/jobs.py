"""Entry points for source data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions.periods import list_months, list_quarters
from laborfisc.functions.text import parse_integer
from laborfisc.labour.collect import Scope
from laborfisc.labour.inputs import active_links, movements, read_survey_cells
from laborfisc.labour.measures import WAGE_COL
from laborfisc.operators.stacking import union_with_label
from laborfisc.quality import coverage, reconcile, records, returns
from laborfisc.quality.coverage import CoverageExpectation
from laborfisc.revenue.staging import YEARS, read_returns
from laborfisc.session import session_for_row_count
from laborfisc.sources.tables import read_source, read_source_as_stored


def period_coverage(
    spark: SparkSession,
    source_dir: str,
    labour_years: Sequence[int] = Scope.years,
    revenue_years: Sequence[int] = YEARS,
) -> DataFrame:
    """Report which expected months, quarters and years are present or missing per source and state."""

    def read_state_periods(table: str, period_expr: str) -> DataFrame:
        df = read_source(spark, source_dir, table)
        return df.selectExpr("sigla_uf AS state", f"{period_expr} AS periodo")

    month_expr = "ano * 100 + mes"
    survey_periods = read_survey_cells(
        spark, source_dir, codes.EARNINGS_CUBE_ID
    ).select(F.col("uf_cod").alias("state"), parse_integer("periodo").alias("periodo"))
    expectations = [
        CoverageExpectation(
            "movements",
            read_state_periods("movements", month_expr),
            list_months(labour_years),
        ),
        CoverageExpectation("links", read_state_periods("links", "ano"), labour_years),
        CoverageExpectation(
            "revenue",
            read_state_periods("revenue_wide", month_expr),
            list_months(revenue_years),
        ),
        CoverageExpectation(
            "survey", survey_periods, list_quarters(labour_years), state_key="id_uf"
        ),
    ]
    return coverage.period_coverage(
        read_source(spark, source_dir, "state_directory"), expectations
    )


def microdata_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count quality issues that exclude or distort gold table records, per source and year."""
    source_configs = {
        "links": (codes.LINK_SEXES, WAGE_COL),
        "movements": (codes.MOVEMENT_SEXES, "salario_mensal"),
    }
    max_row_count = max(
        read_source(spark, source_dir, name).count() for name in source_configs
    )
    session = session_for_row_count(spark, max_row_count)
    issue_counts = {
        name: records.flaw_counts(
            read_source(session, source_dir, name), sex_codes, wage_col
        )
        for name, (sex_codes, wage_col) in source_configs.items()
    }
    return union_with_label("source", issue_counts)


def revenue_return_audit(
    spark: SparkSession, source_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Report missing months, supplementary and duplicate returns, and duplicated amounts per office."""
    session = session_for_row_count(
        spark, read_returns(spark, source_dir, years).count()
    )
    return returns.return_audit(read_returns(session, source_dir, years))


def source_column_profile(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = ("links", "movements", "revenue_wide"),
) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column of the large sources."""
    profiles = {
        name: records.column_profile(read_source_as_stored(spark, source_dir, name))
        for name in tables
    }
    return union_with_label("source", profiles)


def repair_industry_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report link counts and mean wages by sector before and after restoring leading zeros."""
    return records.industry_code_repairs(active_links(spark, source_dir))


def reconcile_wages_with_survey(
    spark: SparkSession, source_dir: str, tolerance_pct: float = 10
) -> DataFrame:
    """Compare mean wages from employment links with published household survey earnings."""
    return reconcile.compare_wages_with_survey(
        active_links(spark, source_dir),
        read_survey_cells(spark, source_dir, codes.EARNINGS_CUBE_ID),
        read_source(spark, source_dir, "state_directory"),
        tolerance_pct,
    )


def reconcile_stock_and_flow(
    spark: SparkSession, source_dir: str, tolerance_pct: float = 5
) -> DataFrame:
    """Compare the year-over-year change in active links with hires minus separations."""
    links = active_links(spark, source_dir)
    return reconcile.compare_stock_with_flow(
        links, movements(spark, source_dir), tolerance_pct
    )
