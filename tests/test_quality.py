"""Test data quality checks, including source reconciliation at and just beyond the tolerances."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.quality import jobs, records, returns
from tests.compare import assert_rows, physical_plan, rows
from tests.samples import DIRECTORY, earnings_file, link, movement, tax_return


def test_wage_difference_tolerance_is_inclusive(spark, sources):
    wages = {2020: 1100, 2021: 900, 2022: 1100.01, 2023: 1000, 2024: 1000}
    published = {2020: "1000", 2021: "1000", 2022: "1000", 2023: "0", 2025: "1000"}
    cells = [
        ("41", f"{year}01", "8101", "4", value) for year, value in published.items()
    ]
    source = sources(
        links=[link(wage, ano=year) for year, wage in wages.items()],
        cube_files=[earnings_file(1, *cells)],
        state_directory=DIRECTORY,
    )
    statuses = ["ok", "ok", "differs", "differs", "only_computed", "only_published"]
    result = jobs.reconcile_wages_with_survey(spark, source)
    assert_rows(result.select("ano", "status"), enumerate(statuses, 2020))


def test_stock_residual_tolerance_is_inclusive(spark, sources):
    stocks = {2019: 20, 2020: 20, 2021: 20, 2023: 20}
    source = sources(
        links=[
            link(ano=year) for year, n_links in stocks.items() for _ in range(n_links)
        ],
        movements=[movement(ano=year) for year in (2020, 2021, 2021, 2022)],
    )
    assert_rows(
        jobs.reconcile_stock_and_flow(spark, source),
        [("PR", 2020, 20, 20, 1, -1, True), ("PR", 2021, 20, 20, 2, -2, False)],
    )


def test_records_are_duplicates_only_if_all_columns_match(spark, sources):
    links = [
        link(),
        link(),
        link(tipo_vinculo=1),
        link(faixa_etaria=""),
        link(sigla_uf="PR "),
    ]
    report = jobs.microdata_quality_report(spark, sources(links=links, movements=[]))
    assert_rows(report.select("source", "n_rows", "n_repeats"), [("links", 5, 1)])


def test_violation_counts_include_duplicates_and_null_years(spark, sources):
    links = [link(0, sexo=3), link(0, sexo=3), link(ano=None), {}, {}, {}]
    movements = [
        movement(cbo_2002="010105 ", idade=121),
        movement(None, cnae_2_subclasse=""),
    ]
    assert_rows(
        jobs.microdata_quality_report(spark, sources(links=links, movements=movements)),
        [
            ("links", 2020, 2, 1, 0, 2, 0, 0, 2, 0, 0),
            ("links", None, 4, 2, 3, 3, 3, 3, 0, 3, 3),
            ("movements", 2020, 2, 0, 0, 0, 1, 1, 0, 1, 1),
        ],
    )


def test_quality_report_shuffles_narrow_keys_without_broadcast(spark, sources):
    source = sources(links=[link()], movements=[movement()])
    plan = physical_plan(jobs.microdata_quality_report(spark, source))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    # The widest shuffle key holds the year, the concatenated codes and two amounts.
    assert max(keys.count("#") for keys in shuffle_keys) == 4
    assert "Broadcast" not in plan and "Sort" not in plan


@pytest.fixture
def many_files(spark, sources, monkeypatch) -> tuple[str, int]:
    """Write four files per core, each sized for one task: 90 unique rows and 10 identical rows."""
    monkeypatch.setattr("laborfisc.session.ROWS_PER_TASK", 100)
    n_files = 4 * spark.sparkContext.defaultParallelism
    for start in range(2, 2 + 90 * n_files, 90):
        amounts = [*range(start, start + 90), *[1] * 10]
        source = sources(
            links=[link(amount) for amount in amounts],
            movements=[movement(amount) for amount in amounts],
            revenue_wide=[tax_return(2020, 1, "PR", irpf=amount) for amount in amounts],
        )
    return source, n_files


def max_rows_per_task(source: DataFrame) -> int:
    """Return the largest partition row count before or after deduplicating on all columns."""
    stages = [
        df.groupBy(F.spark_partition_id()).count() for df in (source, source.distinct())
    ]
    return max(count for per_task in stages for _, count in rows(per_task))


def test_quality_report_keeps_rows_per_task_bounded(spark, many_files):
    source, n_files = many_files
    original_conf = spark.conf.getAll
    with patch.object(records, "flaw_counts", wraps=records.flaw_counts) as spy:
        report = jobs.microdata_quality_report(spark, source)
    assert max(max_rows_per_task(call.args[0]) for call in spy.call_args_list) < 200
    assert_rows(
        report.select("source", "n_rows", "n_repeats"),
        [(name, 100 * n_files, 10 * n_files - 1) for name in ("links", "movements")],
    )
    assert spark.conf.getAll == original_conf


def test_return_audit_keeps_rows_per_task_bounded(spark, many_files):
    source, n_files = many_files
    with patch.object(returns, "return_audit", wraps=returns.return_audit) as spy:
        audit = jobs.revenue_return_audit(spark, source)
    assert max_rows_per_task(spy.call_args.args[0]) < 200
    n_duplicates = 10 * n_files - 1
    assert_rows(
        audit.select("n_returns", "n_repeats", "repeated_amount"),
        [(100 * n_files, n_duplicates, n_duplicates)],
    )
