"""Test that streams match batch results regardless of arrival order, batch size or restarts."""

import os
import random
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from laborfisc.plain_sql import load_sql
from laborfisc.sources.files import Files
from laborfisc.sources.lake import Table
from laborfisc.sources.schemas import SOURCES
from laborfisc.streaming import jobs
from tests.compare import assert_matches_sql, assert_rows, file_mtimes
from tests.samples import edge_case_sources, earnings_file, link, movement

STREAMS = [
    (jobs.stream_silver_links, "links"),
    (jobs.stream_job_flow_balance, "movements"),
    (jobs.stream_survey_wage_gap, "cube_files"),
    (jobs.stream_revenue_totals, "revenue_wide"),
]


@pytest.mark.parametrize("job, name", STREAMS)
def test_out_of_order_input_matches_batch_result_across_restarts(
    spark, sources, lake, job, name
):
    records = edge_case_sources()[name]
    random.Random(5).shuffle(records)
    source_dir = sources(**dict.fromkeys(SOURCES, []) | {name: records[0::3]})
    job(spark, source_dir, lake.root)
    sources(**{name: records[1::3]})
    sources(**{name: records[2::3]})
    job(spark, source_dir, lake.root, files_per_batch=1)
    assert_matches_sql(
        job(spark, source_dir, lake.root), load_sql(job.__name__), source_dir
    )


@pytest.mark.parametrize(
    "written", [False, True], ids=["before the write", "after the write"]
)
def test_retried_batch_is_counted_exactly_once(
    spark, sources, lake, monkeypatch, written
):
    source_dir = sources(movements=[movement(1000)])
    jobs.stream_job_flow_balance(spark, source_dir, lake.root)
    sources(movements=[movement(3000)])
    original_replace = Table.replace

    def failing_replace(*args, **kwargs):
        if written:
            original_replace(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "replace", failing_replace)
        jobs.stream_job_flow_balance(spark, source_dir, lake.root)
    flows_df = jobs.stream_job_flow_balance(spark, source_dir, lake.root)
    assert_rows(flows_df.select("admissoes", "salario_medio_admissao"), [(2, 2000)])


def test_append_is_idempotent_when_checkpoint_commit_is_lost(spark, sources, lake):
    source_dir = sources(links=[link(), link()])
    jobs.stream_silver_links(spark, source_dir, lake.root)
    for commit in Path(lake.root, "checkpoints/silver_links/commits").iterdir():
        commit.unlink()
    assert jobs.stream_silver_links(spark, source_dir, lake.root).count() == 2


def test_late_file_with_old_mtime_is_processed(spark, sources, lake):
    source_dir = sources(links=[link(ano=2023)])
    jobs.stream_silver_links(spark, source_dir, lake.root)
    mtimes_before = file_mtimes(source_dir)
    sources(links=[link(ano=2019)])
    for path in file_mtimes(source_dir).keys() - mtimes_before.keys():
        os.utime(path, (1e9, 1e9))
    assert jobs.stream_silver_links(spark, source_dir, lake.root).count() == 2


def test_survey_applies_revisions_but_ignores_null_markers_and_stale_values(
    spark, sources, lake
):
    def ingest_and_get_gap(file_id: int, male_wage: str, female_wage: str):
        cells = [
            ("41", "202001", "8101", "4", male_wage),
            ("41", "202001", "8101", "5", female_wage),
        ]
        source_dir = sources(cube_files=[earnings_file(file_id, *cells)])
        return jobs.stream_survey_wage_gap(spark, source_dir, lake.root).first().gap_pct

    assert ingest_and_get_gap(5, "120", "100") == 20
    assert ingest_and_get_gap(9, "150", "...") == 50
    assert ingest_and_get_gap(7, "999", "75") == 100


def test_running_stream_processes_new_files_until_stopped(spark, sources, lake):
    source_dir = sources(movements=[movement()])
    live_table = lake.table("live/job_flow_balance")
    stream_thread = threading.Thread(
        target=jobs.stream_job_flow_balance,
        args=(spark, source_dir, lake.root),
        kwargs={"every": "100 milliseconds"},
    )

    def wait_for_hires(expected_count: int):
        deadline = time.monotonic() + 120
        while not (
            live_table.exists()
            and live_table.read().first().admissoes == expected_count
        ):
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    stream_thread.start()
    try:
        wait_for_hires(1)
        sources(movements=[movement()])
        wait_for_hires(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()


@pytest.mark.parametrize("chosen, used", [(None, 19), (3, 3)])
def test_state_partitions_default_to_shuffle_partitions_unless_overridden(
    spark, sources, lake, configured, chosen, used
):
    source_dir = sources(movements=[movement()])
    with configured({"spark.sql.shuffle.partitions": 19}):
        flows_df = jobs.stream_job_flow_balance(
            spark, source_dir, lake.root, state_partitions=chosen
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "19"
    state_dir = Path(lake.root, "checkpoints/job_flow_balance/state/0")
    assert (len(list(state_dir.glob("[0-9]*"))), flows_df.count()) == (used, 1)


def test_batch_writes_only_affected_partitions_without_listing_earlier_versions(
    spark, sources, lake, monkeypatch
):
    for year in (2020, 2021, 2022):
        source_dir = sources(movements=[movement(ano=year)])
    live_dir = Path(lake.root, "live/job_flow_balance")
    listed_names = []
    original_names_in = Files.names_in

    def spy_names_in(fs: Files, directory: str) -> list[str]:
        names = original_names_in(fs, directory)
        listed_names.extend(names if Path(directory) == live_dir else [])
        return names

    monkeypatch.setattr(Files, "names_in", spy_names_in)
    assert (
        jobs.stream_job_flow_balance(
            spark, source_dir, lake.root, files_per_batch=1
        ).count()
        == 3
    )
    assert listed_names == []
    assert [len(list(version.glob("ano=*"))) for version in live_dir.iterdir()] == [
        1,
        1,
        1,
    ]
