"""Tests for running jobs from the command line."""

import pytest

from laborfisc.cli import build_parser, main
from laborfisc.registry import JOBS
from tests.samples import DIRECTORY, movement, tax_return

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_a_subcommand_with_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert "--lake-dir" in capsys.readouterr().out
    assert all(name in parser.format_help() for name in JOBS)


def test_passes_options_to_job_and_writes_output(sources, tmp_path):
    source_dir = sources(
        revenue_wide=[tax_return(2021, 3, "RJ", irpf=7), tax_return(2023, 3, "SP")]
    )
    output_dir = tmp_path / "slice"
    options = [
        "--state",
        "RJ",
        "--year",
        "2021",
        "--output",
        str(output_dir),
        "--format",
        "csv",
    ]
    assert main(["olap_slice", source_dir, *options]) == 0
    (csv_file,) = output_dir.glob("*.csv")
    assert csv_file.read_text() == "mes,nome_mes,total\n3,March,7.00\n"


def test_scope_fields_are_exposed_as_options(sources, lake, capsys):
    source_dir = sources(
        movements=[movement(1234, sigla_uf="SP", ano=2019), movement(5678)]
    )
    options = ["--lake-dir", lake.root, "--states", "SP", "RJ", "--years", "2019"]
    assert main(["collect_movements", source_dir, *options]) == 0
    stdout = capsys.readouterr().out
    assert "1234.00" in stdout and "5678.00" not in stdout


def test_accepts_sql_parameters_as_json(sources, capsys):
    source_dir = sources(
        revenue_wide=[tax_return(2021, 3, "RJ")], state_directory=DIRECTORY
    )
    query = "SELECT descricao FROM dim_tributo WHERE sk_tributo = :key"
    assert (
        main(
            [
                "warehouse_sql",
                source_dir,
                "--query",
                query,
                "--parameters",
                '{"key": 2}',
            ]
        )
        == 0
    )
    assert "IPI FUMO" in capsys.readouterr().out


def test_missing_input_logs_error_and_exits_nonzero(tmp_path, caplog):
    assert main(["silver_links", str(tmp_path)]) == 1
    assert "'links' was not found" in caplog.text


def test_invalid_sql_logs_error_and_exits_nonzero(small_dir, caplog):
    assert (
        main(["warehouse_sql", small_dir, "--query", "SELECT nope FROM dim_tempo"]) == 1
    )
    assert "`nope`" in caplog.text
