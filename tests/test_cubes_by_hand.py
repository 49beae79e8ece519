"""Tests for cube and request jobs, using small synthetic inputs and hand-computed results."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from laborfisc.cubes import jobs
from laborfisc.labour import jobs as labour
from laborfisc.sources.files import Files
from tests.compare import assert_rows, rows
from tests.samples import cube_file, earnings_file, metadata, request, write_sources

CUBE_METADATA = [metadata("5436", "trimestral", ["N1", "N3"], [2])]
DOWNLOAD = earnings_file(
    1,
    ("41", "202001", "8101", "4", "10"),
    ("41", "202001", "8101", "0", "..."),
    ("41", "202002", "8101", "5", "30"),
    ("42", "202001", "8101", "5", "40"),
    ("42", "202002", "8101", "0", None),
)
SWAPPED_CODES = cube_file(
    1,
    "censo_10264",
    "uf year variable sex occupation race",
    ("41", "2022", "9", "4", "1", "2", "100"),
    ("41", "2022", "9", "5", "1", "2", "50"),
    ("41", "2022", "9", "4", "2", "1", "8"),
    ("41", "2022", "9", "5", "2", "1", "X"),
)


def test_swapped_codes_are_distinct_census_categories(spark, sources):
    result_df = labour.census_by_sex(spark, sources(cube_files=[SWAPPED_CODES]))
    assert_rows(
        [row[4:] for row in rows(result_df)],
        [
            ("cor ou raca (codigo)=2;ocupacao (codigo)=1", 100, 50, 50),
            ("cor ou raca (codigo)=1;ocupacao (codigo)=2", 8, None, None),
        ],
    )


def test_duplicates_and_revisions_are_counted_only_across_files(spark, sources):
    duplicate_key_file = earnings_file(
        2, *[("41", "202001", "8101", "4", value) for value in "12"]
    )
    source_dir = sources(cube_files=[SWAPPED_CODES, duplicate_key_file])
    expected_initial = [("10264", 3, 0, 0, None), ("5436", 1, 0, 0, None)]
    assert_rows(jobs.cube_revisions(spark, source_dir), expected_initial)

    cells = [
        ("2", "1", "4", "41", "2022", "9", "90"),
        ("2", "1", "5", "41", "2022", "9", "50"),
    ]
    reordered_file = cube_file(
        3, "censo_10264", "race occupation sex uf year variable", *cells
    )
    sources(cube_files=[reordered_file])
    assert_rows(
        jobs.cube_revisions(spark, source_dir),
        [("10264", 3, 2, 1, 10), expected_initial[1]],
    )


def test_census_collection_uses_levels_and_classifications_from_metadata(
    spark, sources
):
    state_cells = [
        ("41", "2022", "4"),
        ("41", "2022", "0"),
        ("35", "2022", "4"),
        ("41", "2010", "5"),
    ]
    files = [
        cube_file(
            1, "censo_10264", "uf year sex", *[(*cell, "-") for cell in state_cells]
        ),
        cube_file(2, "censo_10264", "country year sex", ("1", "2022", "4", "1")),
        cube_file(3, "censo_10266", "country year sex", ("1", "2022", "0", "2,5")),
        cube_file(4, "censo_10268", "country year sex", ("1", "2022", "4", "3")),
    ]
    metadata_rows = [
        metadata("10264", "decenal", ["N1", "N3"], [2]),
        metadata("10266", "decenal", [], []),
    ]
    assert_rows(
        labour.collect_census_cubes(
            spark, sources(cube_files=files, cube_metadata=metadata_rows)
        ),
        [
            (1, 1, "10264", "n3", "41", None, "4", "-"),
            (3, 1, "10266", "n1", None, None, "0", "2,5"),
        ],
    )


def test_female_share_requires_female_cell_and_nonzero_total(spark, sources):
    population_counts = [
        *[
            ("5", "18837", "1"),
            ("4", "18837", " 2 "),
            ("4", "18837", "9,5"),
            ("0", "18837", "3"),
        ],
        *[("4", "120715", "7"), ("5", "99713", "0"), ("5", "120704", "8")],
    ]
    cells = [("4", "2020", "140", *cell) for cell in population_counts]
    file = cube_file(1, "pnad_7322", "region year variable sex education", *cells)
    shares_df = labour.female_share_by_education(spark, sources(cube_files=[file]))
    assert_rows(shares_df, [("Analfabeto", 33.33), ("Superior completo", None)])


def test_informality_rate_averages_duplicate_cells_and_handles_zero_denominator(
    spark, sources
):
    male_cells = [
        ("4", "8202", "100"),
        ("4", "8202", "300"),
        ("4", "8204", "50"),
        ("4", "8204", "..."),
    ]
    cells = [
        ("41", "202001", *cell)
        for cell in [*male_cells, ("5", "8202", "0"), ("5", "8204", "1")]
    ]
    cells.append(("42", "202001", "4", "8204", "9"))
    source_dir = sources(
        cube_files=[cube_file(1, "pnad_4093", "uf quarter sex variable", *cells)]
    )
    assert_rows(
        labour.informality_rate(spark, source_dir),
        [
            (41, 202001, "Masculino", 200, 50, 25),
            (41, 202001, "Feminino", 0, 1, None),
            (42, 202001, "Masculino", None, 9, None),
        ],
    )


def test_request_validation_reports_first_error(spark, sources):
    cases = [
        ("ok", {"nivel": "N3", "classificacoes": None, "territorios": "nowhere"}),
        ("unknown_cube", {"tabela_id": "404", "nivel": None}),
        ("bad_level", {"nivel": "n6", "periodos": "soon"}),
        ("bad_period", {"periodos": "2020", "classificacoes": "/c9/all"}),
        ("bad_period", {"periodos": "202002-202001"}),
        ("bad_classification", {"classificacoes": "/c2/4,5/c9/all"}),
    ]
    requests = [
        request(request_id, **columns) for request_id, (_, columns) in enumerate(cases)
    ]
    source_dir = sources(cube_requests=requests, cube_metadata=CUBE_METADATA)
    result_df = jobs.validate_cube_requests(spark, source_dir)
    assert_rows(result_df, enumerate(status for status, _ in cases))


def test_coverage_counts_duplicate_downloads_but_deduplicates_list_items(
    spark, sources
):
    requests = [
        request(1, territorios="41,41", periodos="202001,202001,202003"),
        request(2, territorios="all", periodos="202001-202002", classificacoes=None),
        request(3, territorios=None),
        request(4, periodos="soon"),
    ]
    source_dir = sources(
        cube_requests=requests, cube_files=[DOWNLOAD, DOWNLOAD | {"file_id": 2}]
    )
    expected = [(1, 2, 1, 2), (2, 2, 2, 10), (3, 1, 0, 0), (4, 0, 0, 0)]
    assert_rows(jobs.request_coverage(spark, source_dir), expected)


def test_requested_cells_load_once_across_failures_and_reruns(
    spark, sources, lake, monkeypatch
):
    # Cells 3 and 4 match one request's territory and another's period, but neither request fully.
    other_request = request(3, territorios="42", periodos="202002", classificacoes="")
    invalid_request = request(4, territorios="all", classificacoes="/c9/all")
    requests = [request(1), request(2), other_request, invalid_request]
    source_dir = sources(
        cube_requests=requests, cube_metadata=CUBE_METADATA, cube_files=[DOWNLOAD]
    )

    def ingest_cells() -> list[tuple]:
        return rows(
            jobs.collect_requested_cells(spark, source_dir, lake.root).select(
                "pos", "v"
            )
        )

    assert ingest_cells() == [(1, "10"), (5, None)]
    report_df = lake.table("reports/invalid_cube_requests").read()
    assert_rows(report_df.select("request_id", "status"), [(4, "bad_classification")])
    (json_file,) = Path(lake.root).glob("bronze/requested/*/part=5436/*.json")
    assert (
        json.loads(json_file.read_text())["header"] == json.loads(DOWNLOAD["body"])[0]
    )

    sources(cube_requests=[request(5, territorios="all")])
    original_create_text = Files.create_text

    def fail_on_bronze_write(fs: Files, path: str, text: str) -> None:
        if "/bronze/" in path:
            raise OSError("stopped")
        original_create_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Files, "create_text", fail_on_bronze_write)
        ingest_cells()
    assert ingest_cells() == ingest_cells() == [(1, "10"), (4, "40"), (5, None)]


def test_current_values_are_independent_of_merge_order(
    spark, lake, tmp_path, monkeypatch
):
    def merge_file(file_id: int, dimensions: str, *cells: tuple) -> list[tuple]:
        file = cube_file(file_id, "censo_1", dimensions, *cells)
        malformed_file = file | {"file_id": file_id + 100, "body": "try later"}
        source_dir = write_sources(
            tmp_path / str(file_id), cube_files=[file, malformed_file]
        )
        values_df = jobs.current_cube_values(spark, source_dir, lake.root)
        return rows(values_df.select("coordinates", "valor", "file_id"))

    key_2010, key_2022 = (
        f"ano (codigo)={year};pais (codigo)=1" for year in (2010, 2022)
    )
    merge_file(
        5, "country year", ("1", "2022", "1"), ("1", "2022", "2,5"), ("1", "2010", "-")
    )
    placeholder_cells = [("2022", "1", "..."), ("2010", "1", "X")]
    assert merge_file(9, "year country", *placeholder_cells) == [
        (key_2010, None, 9),
        (key_2022, 2.5, 5),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Files, "create_text", Mock(side_effect=OSError("stopped")))
        merge_file(20, "country year", ("1", "2022", "99"))
    older_cells = [("1", "2022", "7"), ("1", "2010", "8")]
    assert merge_file(2, "country year", *older_cells) == [
        (key_2010, 8, 2),
        (key_2022, 2.5, 5),
    ]
    assert merge_file(9, "year country", *placeholder_cells) == [
        (key_2010, 8, 2),
        (key_2022, 2.5, 5),
    ]
