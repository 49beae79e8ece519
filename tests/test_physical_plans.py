"""Test the physical plan properties that keep jobs fast on large, skewed sources."""

import re

import pytest

from laborfisc.labour import gold, inputs
from laborfisc.plain_sql import load_sql
from laborfisc.registry import JOBS
from laborfisc.sources.tables import read_source
from tests.compare import assert_matches_sql, file_mtimes, physical_plan

REPORTS = [
    "annual_job_balance",
    "hiring_wage_against_stock",
    "kpi_state_share",
    "occupation_gap_ranking",
    "pareto_states",
    "period_coverage",
    "request_coverage",
    "revenue_by_location_version",
    "revenue_forecast",
    "stock_flow_extension",
    "wage_position_in_occupation",
]


@pytest.fixture(autouse=True)
def whole_plans(configured):
    with configured({"spark.sql.maxMetadataStringLength": 5000}):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "build, read",
    [
        (gold.wage_gap_by_sector, inputs.active_links),
        (gold.occupation_distribution, inputs.active_links),
        (gold.education_gaps, inputs.active_links),
        (gold.job_flow_balance, inputs.movements),
    ],
)
def test_gold_table_uses_one_scan_one_shuffle_and_partial_aggregation(
    spark, small_dir, build, read
):
    plan = physical_plan(build(read(spark, small_dir)))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert "partial_" in plan and "Window" not in plan


def test_links_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(JOBS["wage_gap_by_age"](spark, small_dir))
    assert "EqualTo(vinculo_ativo_3112,1)" in plan
    assert len(columns_read(plan)) == 6


def test_olap_dice_reads_only_selected_states_and_taxes(spark, small_dir):
    plan = physical_plan(JOBS["olap_dice"](spark, small_dir))
    assert "In(sigla_uf, [RJ,SP])" in plan
    assert columns_read(plan) == {"ano", "sigla_uf", "irpf", "ipi_fumo"}
    assert count_shuffles(plan) == 1


def test_excise_seasonality_reads_only_excise_taxes(spark, small_dir):
    plan = physical_plan(JOBS["excise_seasonality"](spark, small_dir))
    assert columns_read(plan) == {
        "ano",
        "mes",
        "ipi_fumo",
        "ipi_bebidas",
        "ipi_automoveis",
    }


def test_year_filter_prunes_source_partitions(spark, small_dir, tmp_path):
    returns = read_source(spark, small_dir, "revenue_wide")
    returns.write.partitionBy("ano").parquet(str(tmp_path / "revenue_wide.parquet"))
    plan = physical_plan(JOBS["olap_drilldown"](spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: \[[^\]]*ano#\d+ = 2023", plan)
    for name in ("olap_drilldown", "stream_revenue_totals"):
        assert_matches_sql(JOBS[name](spark, str(tmp_path)), load_sql(name), small_dir)


def test_time_dimension_filter_dynamically_prunes_fact_partitions(
    spark, small_dir, lake
):
    JOBS["load_revenue_increment"](spark, small_dir, lake.root)
    for path in file_mtimes(lake.root):
        if "sk_tempo=2022" in path.parent.name:
            path.write_text("made up, and unreadable if 2022 were scanned")
    result = JOBS["warehouse_sql"](spark, small_dir, lake.root)
    assert re.search(
        r"PartitionFilters: \[[^\]]*dynamicpruningexpression\(sk_tempo",
        physical_plan(result),
    )
    assert_matches_sql(result, load_sql("warehouse_sql"), small_dir)


def test_wage_ranking_uses_one_scan_and_one_join(spark, small_dir):
    plan = physical_plan(JOBS["wage_position_in_occupation"](spark, small_dir))
    assert (plan.count("links.parquet"), plan.count("Join ")) == (1, 1)


def test_cube_filter_is_pushed_down_and_json_is_parsed_once(spark, small_dir):
    plan = physical_plan(JOBS["informality_rate"](spark, small_dir))
    assert "EqualTo(file_name,pnad_4093.json)" in plan
    assert (plan.count("from_json"), count_shuffles(plan)) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "cube_file_audit",
        "rejected_csv_lines",
        "revenue_denormalized",
        "validate_cube_requests",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, configured, small_dir, name):
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffles(physical_plan(JOBS[name](spark, small_dir))) == 0


def test_star_schema_query_shuffles_only_partial_aggregates(
    spark, configured, small_dir
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(JOBS["warehouse_sql"](spark, small_dir))
    assert count_shuffles(plan) == 1 and "SortMergeJoin" not in plan


def test_rankings_use_limit_pushdown(spark, small_dir):
    assert "TakeOrderedAndProject" in physical_plan(
        JOBS["largest_wage_gaps"](spark, small_dir)
    )
    assert "WindowGroupLimit" in physical_plan(
        JOBS["occupation_gap_ranking"](spark, small_dir)
    )
