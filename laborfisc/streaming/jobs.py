"""Entry points for the streaming jobs.

Each job processes the source files added since its last run against the same `lake_dir` and
returns the updated table. `files_per_batch` limits the size of each micro-batch. With a trigger
interval in `every`, such as '10 minutes', the job polls for new files until it is stopped.

`state_partitions` sets the number of state store partitions of a streaming aggregation and defaults
to the session's shuffle partitions. The first run fixes it for the lifetime of the checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.labour import gold, households, silver
from laborfisc.labour.measures import compute_wage_gap
from laborfisc.revenue import staging
from laborfisc.session import with_settings
from laborfisc.sources.cubes import page_cells, survey_pages
from laborfisc.sources.lake import Lake
from laborfisc.sources.schemas import LINK_EXTRACT
from laborfisc.sources.tables import stream_source
from laborfisc.streaming.sinks import append_stream, upsert_stream


def stream_silver_links(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Normalize incoming employment links and append each exactly once, partitioned by year."""
    links = silver.active(stream_source(spark, source_dir, "links", files_per_batch))
    normalized = silver.normalize_links(links.select(*LINK_EXTRACT.names))
    return append_stream(
        normalized, Lake(spark, lake_dir), "silver_links", ["ano"], every
    )


def stream_job_flow_balance(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update monthly hires, separations, net jobs and hiring wages, including late data."""
    session = _streaming_session(spark, state_partitions)
    movements = stream_source(session, source_dir, "movements", files_per_batch)
    flows = gold.job_flow_balance(silver.normalize_movements(movements))
    return upsert_stream(
        flows, Lake(spark, lake_dir), "job_flow_balance", gold.FLOW_KEYS, every
    )


def stream_survey_wage_gap(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert new and revised usual earnings as downloads arrive, and return the wage gap."""
    session = _streaming_session(spark, state_partitions)
    files = stream_source(session, source_dir, "cube_files", files_per_batch)
    latest = households.get_latest_values(
        page_cells(survey_pages(files, codes.EARNINGS_CUBE_ID))
    )
    latest = latest.withColumn("ano", F.expr("int(periodo DIV 100)"))
    lake = Lake(spark, lake_dir)
    earnings = upsert_stream(
        latest, lake, "usual_earnings", households.SERIES_KEYS, every
    )
    return compute_wage_gap(earnings, ["uf_cod", "periodo"], "valor")


def stream_revenue_totals(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    years: Sequence[int] = staging.YEARS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update revenue by month, state and tax, including late and supplementary tax returns."""
    session = _streaming_session(spark, state_partitions)
    tax_returns = stream_source(session, source_dir, "revenue_wide", files_per_batch)
    keys = [*staging.STATE_MONTH, "bk_tributo"]
    totals = staging.tax_totals(staging.filter_years(tax_returns, years))
    totals = totals.selectExpr(*keys, "zeroifnull(valor) AS total", "n_amounts")
    return upsert_stream(totals, Lake(spark, lake_dir), "revenue_totals", keys, every)


def _streaming_session(
    spark: SparkSession, state_partitions: int | None
) -> SparkSession:
    if state_partitions is None:
        return spark
    return with_settings(spark, {"spark.sql.shuffle.partitions": state_partitions})
