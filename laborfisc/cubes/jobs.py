"""Entry points for planning, validating, ingesting and merging cube downloads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from laborfisc.cubes import audit, catalog, current, requests
from laborfisc.sources.cubes import PAGE_SCHEMA, page_cells
from laborfisc.sources.formats import JSON_LINES
from laborfisc.sources.lake import Lake
from laborfisc.sources.landing import AppendOnlyDataset
from laborfisc.sources.tables import read_source

log = logging.getLogger(__name__)


def cube_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the territorial level and classification selectors to request for each cube."""
    return catalog.build_cube_catalog(read_source(spark, source_dir, "cube_metadata"))


def cube_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the parse status, layout and usable value count of each downloaded file."""
    return audit.cube_file_audit(read_source(spark, source_dir, "cube_files"))


def cube_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many of each cube's values changed between downloads, and by how much."""
    return audit.summarize_cube_revisions(read_source(spark, source_dir, "cube_files"))


def request_period_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand each request's period range or list to one row per period."""
    return requests.build_request_period_spine(
        read_source(spark, source_dir, "cube_requests")
    )


def validate_cube_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each request's cube, level, period type and classifications against the metadata."""
    requests_df = read_source(spark, source_dir, "cube_requests")
    validated = requests.validate_requests(
        requests_df, read_source(spark, source_dir, "cube_metadata")
    )
    return validated.select("request_id", "status")


def request_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the downloaded cells and periods that match each request."""
    requests_df = read_source(spark, source_dir, "cube_requests")
    return requests.request_coverage(
        requests_df, read_source(spark, source_dir, "cube_files")
    )


def collect_requested_cells(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest each downloaded cell matching a valid request once, and return all ingested cells.

    Reruns append only new cells. Invalid requests are written to `reports/invalid_cube_requests`.
    """
    lake = Lake(spark, lake_dir)
    requests_df = read_source(spark, source_dir, "cube_requests")
    validated = requests.validate_requests(
        requests_df, read_source(spark, source_dir, "cube_metadata")
    )
    report = lake.table("reports/invalid_cube_requests")
    if n_invalid := report.replace(validated.filter("status != 'ok'")).count():
        log.warning(
            "%d invalid requests are left out; see %s", n_invalid, report.current()
        )

    files = read_source(spark, source_dir, "cube_files")
    bronze = AppendOnlyDataset(
        spark, f"{lake.root}/bronze/requested", JSON_LINES, PAGE_SCHEMA
    )
    requests.append_new_cells(
        bronze,
        requests.filter_requested_cells(validated.filter("status = 'ok'"), files),
    )
    return page_cells(bronze.read()).select(
        "file_id",
        "pos",
        "tabela_id",
        "nivel",
        "territorio",
        "periodo",
        "variavel",
        "sexo_cod",
        "v",
    )


def current_cube_values(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the source's downloads into the silver table of latest observation values."""
    table = Lake(spark, lake_dir).silver("cube_values")
    return current.merge_downloads(
        table, read_source(spark, source_dir, "cube_files")
    ).drop("pos")
