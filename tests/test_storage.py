"""Table storage tests: round trips, overwrites, interrupted writes and task retries."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from laborfisc.errors import JobError, MissingInputError
from laborfisc.sources.formats import EXTRACT_CSV, JSON_LINES, PARQUET, REPORT_CSV
from laborfisc.sources.lake import Lake
from laborfisc.sources.scratch import scratch_dir
from tests.compare import assert_rows, file_mtimes, table

# Synthetic edge cases for CSV serialization.
TEXTS = [
    "007",
    " a ",
    "Saúde",
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "\\",
    '\\"',
    "#x",
    "null",
    " ",
]


def failing_dataframe(spark):
    return spark.range(10).selectExpr("if(id = 7, raise_error('stopped'), id) AS id")


@pytest.mark.parametrize("file_format", [PARQUET, JSON_LINES, REPORT_CSV, EXTRACT_CSV])
def test_round_trip_preserves_values_and_types(spark, lake, file_format):
    texts = [*TEXTS, None] if file_format is EXTRACT_CSV else [*TEXTS, None, ""]
    records = [
        (text, 1 / 3e9, Decimal("-0.10"), date(9999, 12, 31), text) for text in texts
    ]
    records.append((None,) * 5)
    df = table(spark, "a string, b double, c decimal(18,2), d date, e string", records)
    lake.table("t", file_format).replace(df)
    stored_df = lake.table("t", file_format).read()
    assert stored_df.dtypes == df.dtypes
    assert_rows(stored_df, records, tolerance=0)


def test_extract_csv_reads_empty_string_as_null(spark, lake):
    stored_df = lake.table("t", EXTRACT_CSV).replace(
        table(spark, "a int, b string", [(1, "")])
    )
    assert_rows(stored_df, [(1, None)])


def test_partitioned_write_preserves_column_order_and_nulls(spark, lake):
    records = [(2020, "a"), (None, "b")]
    stored_df = lake.table("t").replace(
        table(spark, "ano int, v string", records), ["ano"]
    )
    assert_rows(stored_df, records)


def test_replace_exposes_only_new_rows_and_retains_old_files(spark, lake):
    lake.table("t").replace(spark.range(3))
    mtimes_before = file_mtimes(lake.root)
    lake.table("t").replace(
        lake.table("t").read().selectExpr("id + 10 AS id"), source="itself"
    )
    assert_rows(lake.table("t").read(), [(10,), (11,), (12,)])
    assert lake.table("t").notes()["source"] == "itself"
    assert mtimes_before.items() <= file_mtimes(lake.root).items()


def test_failed_write_preserves_previous_version(spark, lake):
    lake.table("t").replace(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        lake.table("t").replace(failing_dataframe(spark))
    assert_rows(lake.table("t").read(), [(0,)])


def test_only_versions_older_than_current_are_superseded(spark, lake):
    lake_table = lake.table("t")
    lake_table.replace(spark.range(1))
    first_version = lake_table.current()
    lake_table.replace(spark.range(2))
    with lake_table.new_version() as uncommitted_path:
        PARQUET.write(spark.range(3), uncommitted_path)
        assert lake_table.superseded() == [first_version]


def test_replace_partitions_preserves_other_partitions_and_their_directories(
    spark, lake
):
    lake_table = lake.table("t")
    lake_table.replace(
        table(spark, "ano int, v int", [(1, 10), (2, 20), (11, 30)]), ["ano"]
    )
    first_version = lake_table.current()
    lake_table.replace_partitions(
        table(spark, "ano int, v int", [(1, 11)]), "ano", [1, 2]
    )
    assert_rows(lake_table.read(), [(1, 11), (11, 30)])
    assert lake_table.superseded() == []
    lake_table.replace_partitions(
        table(spark, "ano int, v int", [(11, 31)]), "ano", [11]
    )
    assert_rows(lake_table.read(), [(1, 11), (11, 31)])
    assert lake_table.superseded() == [first_version]


def test_replace_partitions_rejects_unpartitioned_table(spark, lake):
    lake.table("t").replace(table(spark, "ano int, v int", [(1, 10), (2, 20)]))
    with pytest.raises(JobError, match="not partitioned by ano"):
        lake.table("t").replace_partitions(
            table(spark, "ano int, v int", [(1, 11)]), "ano", [1]
        )


def test_bundle_replace_is_atomic(spark, lake):
    lake.bundle("b").replace({"x": spark.range(1), "y": spark.range(1)})
    with pytest.raises(PySparkException, match="stopped"):
        lake.bundle("b").replace({"x": spark.range(5), "y": failing_dataframe(spark)})
    assert [df.count() for df in lake.bundle("b").read().values()] == [1, 1]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, lake):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    stored_df = lake.table("t").replace(
        spark.range(0, 100, 1, 2).mapInArrow(fail_once, "id bigint")
    )
    assert_rows(stored_df, [(row_id,) for row_id in range(100)])


def test_reading_missing_table_raises_missing_input_error(lake):
    with pytest.raises(MissingInputError, match="silver/links"):
        lake.silver("links").read()


def test_lake_path_supports_spaces_and_accents(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "relatórios de 2020"))
    assert_rows(lake.gold("t").replace(spark.range(1)), [(0,)])


def fake_cluster_session(checkpoint_dir: str | None):
    """Return a stub SparkSession with a YARN master."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dir_is_unique_and_under_checkpoint_dir():
    paths = {
        scratch_dir(fake_cluster_session("hdfs:///shared/"), "table") for _ in range(2)
    }
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/laborfisc/") for path in paths)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch_dir(fake_cluster_session(None), "table")


def test_scratch_dir_works_in_local_mode_without_changing_session_config():
    session = fake_cluster_session(None)
    session.sparkContext.master = "local[2]"
    assert "/laborfisc/table-" in scratch_dir(session, "table")
    assert session.conf == {"spark.checkpoint.dir": None}
