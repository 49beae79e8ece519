"""Tests for bronze ingestion: reruns, late-arriving years, failures and trial runs."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from laborfisc.errors import IncompleteLoadError, MissingInputError
from laborfisc.labour import jobs
from laborfisc.labour.collect import RegisterCollector, Scope
from laborfisc.plain_sql import load_sql
from laborfisc.sources.landing import require_complete
from tests.compare import assert_rows, database, file_mtimes, rows
from tests.samples import earnings_file, link, movement, write_sources

THREE_YEARS = Scope(years=[2020, 2021, 2022])


def test_writes_each_year_as_csv_partition_with_header(spark, sources, lake):
    source_dir = sources(
        links=[link(cbo_2002="010105 "), link(ano=2021, vinculo_ativo_3112="0")]
    )
    jobs.collect_active_links(spark, source_dir, lake.root)
    (csv_file,) = Path(lake.root).rglob("*.csv")
    assert csv_file.parent.name == "part=2020"
    header, line = csv_file.read_text().splitlines()
    assert header.startswith("ano,sigla_uf,sexo,")
    assert line == "2020,PR,1,30,010105 ,0161099,1000.00,7"


def test_rerun_loads_only_newly_published_years(spark, sources, lake):
    source_dir = sources(links=[link(), link()], movements=[movement(ano=2021)])
    jobs.collect_registers(spark, source_dir, lake.root, THREE_YEARS)
    mtimes_before = file_mtimes(lake.root)
    sources(links=[link(), link(ano=2021)])
    assert_rows(
        jobs.collect_registers(spark, source_dir, lake.root, THREE_YEARS),
        [
            ("links", 2020, "skipped", 2),
            ("links", 2021, "loaded", 1),
            ("links", 2022, "empty", 0),
            ("movements", 2020, "empty", 0),
            ("movements", 2021, "skipped", 1),
            ("movements", 2022, "empty", 0),
        ],
    )
    assert mtimes_before.items() <= file_mtimes(lake.root).items()


def test_refresh_replaces_existing_year_partition(spark, sources, lake):
    source_dir = sources(movements=[movement(), movement(ano=2021)])
    jobs.collect_movements(spark, source_dir, lake.root)
    sources(movements=[movement(), movement(ano=2021, mes=2)])
    bronze_df = jobs.collect_movements(
        spark, source_dir, lake.root, Scope(refresh_years=[2021])
    )
    assert_rows(bronze_df.select("ano", "mes"), [(2020, 1), (2021, 1), (2021, 2)])

    landing = RegisterCollector(lake, "movements").landing
    assert landing.superseded() == []
    jobs.collect_movements(spark, source_dir, lake.root, Scope(refresh_years=[2020]))
    assert landing.superseded() == list(landing.versions())[-1:]


def test_refresh_clears_year_when_source_is_empty(spark, sources, lake, tmp_path):
    jobs.collect_registers(spark, sources(movements=[movement()], links=[]), lake.root)
    empty_source_dir = write_sources(tmp_path / "emptied", movements=[], links=[])
    report_df = jobs.collect_registers(
        spark, empty_source_dir, lake.root, Scope(refresh_years=[2020])
    )
    assert ("movements", 2020, "empty", 0) in rows(report_df)
    assert RegisterCollector(lake, "movements").read().count() == 0


def test_partially_written_year_is_reloaded(spark, sources, lake):
    source_dir = sources(movements=[movement()] * 3)
    collector = RegisterCollector(lake, "movements", THREE_YEARS)
    with pytest.raises(
        KeyboardInterrupt
    ), collector.landing.new_version() as version_dir:
        collector.landing.write_parts(
            collector.extract(source_dir)([2020]).limit(1), version_dir
        )
        raise KeyboardInterrupt
    assert collector.collect(source_dir)[2020] == "loaded"
    assert collector.read().count() == 3


def test_failed_year_is_reported_without_blocking_other_years(spark, sources, lake):
    source_dir = sources(movements=[movement(ano=year) for year in THREE_YEARS.years])
    collector = RegisterCollector(lake, "movements", THREE_YEARS)
    extract = collector.extract(source_dir)
    failing_expr = F.expr("if(ano = 2021, raise_error('unreadable'), mes)")

    statuses = collector.landing.land(
        THREE_YEARS.years, lambda years: extract(years).withColumn("mes", failing_expr)
    )
    assert statuses == {2020: "loaded", 2021: "failed", 2022: "loaded"}
    with pytest.raises(IncompleteLoadError, match="2021"):
        require_complete("movements", statuses)
    with pytest.raises(MissingInputError, match="2021"):
        collector.read()

    assert collector.collect(source_dir) == {
        2020: "skipped",
        2021: "loaded",
        2022: "skipped",
    }
    assert collector.read().count() == 3


def test_year_is_reloaded_when_state_scope_changes(spark, sources, lake):
    source_dir = sources(movements=[movement(), movement(sigla_uf="SP")])
    assert jobs.collect_movements(spark, source_dir, lake.root).count() == 1
    assert (
        jobs.collect_movements(
            spark, source_dir, lake.root, Scope(states=["PR", "SP"])
        ).count()
        == 2
    )


def test_trial_run_loads_subset_and_does_not_count_as_full_load(
    spark, awkward_dir, lake
):
    all_rows = Counter(
        database(awkward_dir).sql(load_sql("collect_movements")).fetchall()
    )
    counts_by_year = Counter(row[0] for row in all_rows.elements())
    row_limit = sorted(counts_by_year.values())[1] - 1

    trial_rows = Counter(
        rows(jobs.collect_trial_run(spark, awkward_dir, lake.root, cap=row_limit))
    )
    assert trial_rows <= all_rows
    assert Counter(row[0] for row in trial_rows.elements()) == {
        year: min(row_limit, count) for year, count in counts_by_year.items()
    }
    assert_rows(
        jobs.collect_movements(spark, awkward_dir, lake.root), all_rows.elements()
    )


def test_trial_run_can_be_limited_to_one_year(spark, awkward_dir):
    trial_df = jobs.collect_trial_run(spark, awkward_dir, cap=2, year=2021)
    assert_rows(trial_df.select("ano"), [(2021,), (2021,)])


def test_cubes_are_ingested_once_with_raw_cells_and_header(spark, sources, lake):
    download = earnings_file(
        7, ("35", "202001", "8101", "4", "1"), ("41", "202001", "8101", "5", None)
    )
    header, _, in_scope_cell = json.loads(download["body"])
    source_dir = sources(cube_files=[download])
    first_run_rows = rows(jobs.collect_survey_cubes(spark, source_dir, lake.root))

    (json_file,) = Path(lake.root).rglob("part=5436/*.json")
    page = json.loads(json_file.read_text())
    assert (page["header"], page["cells"]) == (
        header,
        [{"pos": 2, "fields": in_scope_cell}],
    )

    sources(cube_files=[download | {"file_id": 8}])
    assert (
        rows(jobs.collect_survey_cubes(spark, source_dir, lake.root)) == first_run_rows
    )
