"""Verify that each job with a reference SQL query returns the same schema and rows as the query."""

from datetime import datetime

import pytest

from laborfisc.errors import MissingInputError
from laborfisc.plain_sql import has_sql, load_sql
from laborfisc.registry import JOBS
from laborfisc.sources.schemas import SOURCES
from tests.compare import assert_matches_sql
from tests.samples import write_sources

FILE_BASED_JOBS = {
    "silver_survey",
    "silver_movements_from_csv",
    "silver_links_from_csv",
    "rejected_csv_lines",
}

# Job options required to reproduce the result of the reference SQL.
OPTIONS = {"publish_revenue_warehouse": {"loaded_at": datetime(2025, 1, 1)}}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SOURCES, []))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list(filter(has_sql, JOBS)))
def test_job_matches_reference_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    result = JOBS[name](spark, source_dir, **OPTIONS.get(name, {}))
    assert_matches_sql(result, load_sql(name), source_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in FILE_BASED_JOBS])
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if has_sql(name):
        assert_matches_sql(result, load_sql(name), empty_dir)
    else:
        count_cols = [name for name in ("n", "n_rows") if name in result.columns]
        assert all(count_cols and row[count_cols[0]] == 0 for row in result.collect())


@pytest.mark.parametrize("name", sorted(FILE_BASED_JOBS))
def test_job_raises_when_no_file_matches(spark, empty_dir, name):
    with pytest.raises(MissingInputError, match="There is no"):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_raises_when_source_is_missing(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match="was not found"):
        JOBS[name](spark, str(tmp_path))
