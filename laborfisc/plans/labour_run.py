"""The labour-market pipeline, from source ingestion to export."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laborfisc.errors import JobError
from laborfisc.labour import gold, jobs, layers, silver
from laborfisc.labour.collect import (
    CensusCubeCollector,
    RegisterCollector,
    Scope,
    SurveyCubeCollector,
)
from laborfisc.operators.stacking import row_counts, union_with_label
from laborfisc.session import run_concurrently
from laborfisc.sources.cubes import page_cells
from laborfisc.sources.lake import Lake
from laborfisc.sources.landing import require_complete

STAGES = ("collect", "normalize", "analyse", "export")


class LabourRun:
    """Runs the four pipeline stages against one lake.

    Each stage reads only the previous stage's persisted output, so it can run on its own, in
    another process or after an interruption. It raises `MissingInputError` if that input is absent.
    """

    def __init__(self, lake: Lake, source_dir: str, scope: Scope = Scope()):
        self.lake = scope.layers_in(lake)
        self.source_dir = source_dir
        self.movements = RegisterCollector(lake, "movements", scope)
        self.links = RegisterCollector(lake, "links", scope)
        self.survey = SurveyCubeCollector(lake, scope)
        self.census = CensusCubeCollector(lake, scope)
        self._gold_from_silver = partial(layers.gold_from_silver, lake, scope=scope)

    def collect(self, with_census: bool = True) -> None:
        """Incrementally ingest the sources into bronze. A failed load does not stop the others."""
        collectors = [self.movements, self.links, self.survey] + [
            self.census
        ] * with_census
        load_tasks = [
            partial(collector.collect, self.source_dir) for collector in collectors
        ]
        for collector, statuses in zip(
            collectors, run_concurrently(self.lake.spark, load_tasks)
        ):
            require_complete(collector.landing.path, statuses)

    def normalize(self) -> None:
        """Rebuild silver from bronze."""
        tables = {
            "movements": (silver.normalize_movements(self.movements.read()), ["ano"]),
            "links": (silver.normalize_links(self.links.read()), ["ano"]),
            "survey": (silver.normalize_survey(page_cells(self.survey.read())), []),
        }
        write_tasks = [
            partial(self.lake.silver(name).replace, *args)
            for name, args in tables.items()
        ]
        run_concurrently(self.lake.spark, write_tasks)

    def analyse(
        self, names: Sequence[str] = tuple(gold.THEMES)
    ) -> dict[str, DataFrame]:
        """Rebuild and return the selected gold tables, each from its upstream silver table."""
        tables = {name: self._gold_from_silver(name) for name in names}
        write_tasks = [
            partial(gold.store, self.lake, name, df) for name, df in tables.items()
        ]
        gold_dfs = dict(zip(tables, run_concurrently(self.lake.spark, write_tasks)))
        if "wage_gap_by_state" in gold_dfs:
            gold.warn_if_sex_missing(gold_dfs["wage_gap_by_state"])
        return gold_dfs

    def export(self) -> None:
        """Export the gold tables as a bundle."""
        gold.export_gold_tables(self.lake)

    def inventory(self) -> DataFrame:
        """Return the row count of each existing dataset, or the cell count for paged cubes."""
        collectors = {
            "collect_movements": self.movements,
            "collect_active_links": self.links,
            "collect_survey_cubes": self.survey,
            "collect_census_cubes": self.census,
        }
        datasets = {}
        for name, collector in collectors.items():
            if collector.landing.exists():
                df = collector.read()
                is_paged = "cells" in df.columns
                datasets["bronze", name] = (
                    df.selectExpr("explode(cells)") if is_paged else df
                )
        tables = {
            ("silver", f"silver_{name}"): self.lake.silver(name)
            for name in ("movements", "links", "survey")
        } | {("gold", name): self.lake.gold(name) for name in gold.THEMES}
        datasets |= {
            labels: table.read() for labels, table in tables.items() if table.exists()
        }
        return row_counts(["layer", "dataset"], datasets)


def labour_full_run(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Ingest and normalize the four sources, then compute and export the five gold tables.

    Returns the row count of every stored dataset. Reruns skip data already ingested into bronze.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise JobError(f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}")
    run = LabourRun(Lake(spark, lake_dir), source_dir, scope)
    for stage in STAGES:
        if stage in stages:
            getattr(run, stage)()
    return run.inventory()


def gold_from_stored_silver(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    scope: Scope = Scope(),
    tables: Sequence[str] = tuple(gold.THEMES),
) -> DataFrame:
    """Rebuild gold tables from the silver layer in `lake_dir` and return their control totals.

    Each gold table reads only its upstream silver table, not the sources. If `lake_dir` is omitted,
    the sources in scope are first ingested and normalized into a new lake.
    """
    if not tables or not set(tables) <= gold.THEMES.keys():
        raise JobError(
            f"Choose one or more of the gold tables {', '.join(gold.THEMES)}"
        )
    run = LabourRun(Lake(spark, lake_dir), source_dir, scope)
    if lake_dir is None:
        run.collect(with_census=False)
        run.normalize()
    gold_dfs = run.analyse(tables)
    return union_with_label(
        "dataset",
        {name: gold.compute_control_totals(gold_dfs[name]) for name in gold_dfs},
    )


def export_gold_bundle(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the five gold table jobs, export their output and return a listing of the bundle."""
    lake = Lake(spark, lake_dir)
    gold_jobs = [
        jobs.wage_gap_by_state,
        jobs.wage_gap_by_education,
        jobs.wage_gap_by_sector,
        jobs.occupation_distribution,
        jobs.job_flow_balance,
    ]
    run_concurrently(
        spark, [partial(job, spark, source_dir, lake.root) for job in gold_jobs]
    )
    return gold.export_gold_tables(lake)
