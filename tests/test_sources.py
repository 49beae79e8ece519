"""Tests for reading source tables in non-Parquet formats."""

import pytest

from laborfisc.plain_sql import load_sql
from laborfisc.registry import JOBS
from laborfisc.sources.formats import EXTRACT_CSV, JSON_LINES, ORC
from laborfisc.sources.tables import read_source
from tests.compare import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "file_format", [ORC, JSON_LINES, EXTRACT_CSV], ids=lambda fmt: fmt.name
)
def test_jobs_and_streams_read_any_format_by_column_name(
    spark, small_dir, tmp_path, file_format
):
    for name in ("revenue_wide", "state_directory", "state_snapshots"):
        source_df = read_source(spark, small_dir, name).drop("imposto_exportacao")
        reordered_df = source_df.select(*sorted(source_df.columns))
        file_format.write(reordered_df, str(tmp_path / f"{name}.{file_format.name}"))
    for name in ("revenue_by_location_version", "stream_revenue_totals"):
        assert_matches_sql(JOBS[name](spark, str(tmp_path)), load_sql(name), small_dir)


def test_single_csv_file_preserves_leading_zeros(spark, tmp_path):
    (tmp_path / "state_directory.csv").write_bytes(
        'id_uf,sigla,nome\r\n07,XX,"A, ""é"""'.encode()
    )
    states_df = read_source(spark, str(tmp_path), "state_directory")
    assert_rows(states_df, [("XX", "07", 'A, "é"', None)])


@pytest.mark.parametrize(
    "second_file, complaint",
    [("populacao,ano\n5,2021\n", "header"), ("ano,populacao\n2021,many\n", "many")],
)
def test_csv_read_fails_on_header_or_type_mismatch(
    spark, tmp_path, second_file, complaint
):
    csv_dir = tmp_path / "population.csv"
    csv_dir.mkdir()
    (csv_dir / "first.csv").write_text("ano,populacao\n2020,4\n")
    (csv_dir / "second.csv").write_text(second_file)
    with pytest.raises(Exception, match=complaint):
        read_source(spark, str(tmp_path), "population").collect()
