"""Test reading CSV extracts and cube pages using synthetic files, some deliberately malformed."""

import json
import os
from decimal import Decimal

import pytest

from laborfisc.cubes.audit import cube_file_audit
from laborfisc.cubes.catalog import build_cube_catalog
from laborfisc.cubes.jobs import cube_revisions
from laborfisc.errors import MissingInputError
from laborfisc.labour import jobs
from laborfisc.sources.cubes import page_cells, parse_pages
from laborfisc.sources.extracts import (
    get_valid_rows,
    parse_extracts,
    read_extracts,
    get_rejected_rows,
)
from laborfisc.sources.schemas import INT, MONEY, TEXT, struct
from laborfisc.sources.tables import read_source
from laborfisc.streaming.jobs import stream_survey_wage_gap
from tests.compare import assert_rows, file_mtimes, rows, table
from tests.samples import earnings_file

SCHEMA = struct(ano=INT, code=TEXT, wage=MONEY)


def cube_files(spark, *bodies):
    files = [(file_id, "pnad_1.json", body) for file_id, body in enumerate(bodies)]
    return table(spark, "file_id bigint, file_name string, body string", files)


def test_parsing_uses_per_file_headers_and_records_rejection_reasons(spark):
    bodies = [
        (
            "a",
            'ano,code,wage\n2020.0,"0,""7 ",1.500\n2020,1,1.005\n3000000000,1,1\n2020,1\n',
        ),
        (
            "b",
            "\N{BYTE ORDER MARK}extra,wage,ano\r\n\r\nx,.5,2021\r\nx,1e3,2021\r\nextra,wage,ano",
        ),
    ]
    parsed = parse_extracts(
        table(spark, "file_name string, body string", bodies), SCHEMA
    )
    assert_rows(
        get_valid_rows(parsed),
        [("a", 2020, '0,"7 ', Decimal("1.5")), ("b", 2021, None, Decimal("0.5"))],
    )
    assert_rows(
        get_rejected_rows(parsed),
        [
            ("a", "2020,1,1.005", "bad wage"),
            ("a", "3000000000,1,1", "bad ano"),
            ("a", "2020,1", "wrong field count"),
            ("b", "x,1e3,2021", "bad wage"),
            ("b", "extra,wage,ano", "bad ano"),
        ],
    )


def test_rejected_rows_are_quarantined(spark, awkward_dir, lake):
    jobs.silver_links_from_csv(spark, awkward_dir, lake.root)
    assert_rows(
        lake.silver("links").rejects().select("file_name", "line", "flaw"),
        [
            ("rais_2020_4.csv", '1,"",2020,n/d', "bad valor_remuneracao_media"),
            ("rais_2020_4.csv", "1.5,7,2020,1", "bad sexo"),
        ],
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "job",
    [
        jobs.silver_movements_from_csv,
        jobs.silver_links_from_csv,
        jobs.rejected_csv_lines,
    ],
)
def test_csv_directory_and_bronze_table_yield_same_rows(
    spark, request, tmp_path, folder, job
):
    source = request.getfixturevalue(folder)
    for name, body in read_source(spark, source, "bronze_files").collect():
        (tmp_path / name).write_bytes(body.encode())
    assert_rows(job(spark, source, csv_dir=str(tmp_path)), rows(job(spark, source)))


def test_valid_and_rejected_rows_share_one_write_and_manifest(spark, awkward_dir, lake):
    jobs.silver_movements_from_csv(spark, awkward_dir, lake.root)
    names = [path.name for path in file_mtimes(lake.root)]
    assert names.count("_SUCCESS") == names.count("_manifest.json") == 1


def test_rejected_rows_are_listed_when_only_one_source_has_files(spark, sources):
    source = sources(
        bronze_files=[{"file_name": "rais_1.csv", "body": "ano\n2020\nsoon\n"}]
    )
    rejected = jobs.rejected_csv_lines(spark, source)
    assert_rows(rejected, [("links", "rais_1.csv", "soon", "bad ano")])


def test_directory_without_extracts_raises(spark, small_dir, tmp_path):
    with pytest.raises(MissingInputError, match="rais_"):
        jobs.silver_links_from_csv(spark, small_dir, csv_dir=str(tmp_path))


def test_large_csv_is_split_into_partitions_sharing_one_header(
    spark, configured, tmp_path
):
    path = tmp_path / "large.csv"
    path.write_text(
        "code,ano\n" + "".join(f"{number:06d},2020\n" for number in range(3000))
    )
    with configured({"spark.sql.files.maxPartitionBytes": 4096}):
        parsed = get_valid_rows(read_extracts(spark, [str(path)], SCHEMA))
        assert parsed.selectExpr("spark_partition_id()").distinct().count() > 5
        assert_rows(
            parsed.select("ano", "code"), [(2020, f"{n:06d}") for n in range(3000)]
        )


def test_page_must_be_json_array_of_flat_objects(spark):
    statuses = {
        ' [ {"V": "Valor"} ,\n {"V": 1} ] ': "ok",
        '[{"V": "[a] {b} \\" }"}, {"V": "{"}]': "ok",
        '[{"V": "Valor"}]': "no_cells",
        '[{"V": "Valor"}, {"V": {"x": 1}}]': "unreadable",
        '[{"V": "Valor"}, {"V": [1]}]': "unreadable",
        '[{"V": "Valor"}, null]': "unreadable",
        '[{"V": "Valor"}, 3]': "unreadable",
        '[{"V": "Valor"}, {"V": NaN}]': "unreadable",
        '[{"V": "Valor"}] and more': "unreadable",
        '{"V": "Valor"}': "unreadable",
        "[{'V': 'Valor'}]": "unreadable",
    }
    audit = cube_file_audit(cube_files(spark, *statuses))
    assert [row[1] for row in rows(audit)] == list(statuses.values())


def test_column_roles_are_resolved_by_precedence_then_smallest_key(spark):
    header = {
        "MC": "Sexo",
        "D1C": "Anos de estudo (Código)",
        "D2N": "Trimestre",
        "D3C": "Sexo por unidade da federação",
        "D4C": "ANO (CÓDIGO)",
        "D6C": "Sexo (Código)",
        "D5C": "Sexo da pessoa responsável (Código)",
        "D7C": None,
    }
    body = json.dumps([header, {key: key for key in header}])
    cells = page_cells(parse_pages(cube_files(spark, body)))
    assert_rows(
        cells.select("uf_cod", "periodo", "sexo_cod", "regiao_cod", "categoria"),
        [
            (
                "D3C",
                "D4C",
                "D5C",
                None,
                "=D7C;anos de estudo (codigo)=D1C;sexo (codigo)=D6C",
            )
        ],
    )


def test_multi_megabyte_page_is_fully_parsed(spark):
    records = [{"V": str(number), "MN": 'a "b" ' * 9} for number in range(40000)]
    body = json.dumps([{"V": "[Valor]"}, *records])
    cells = page_cells(parse_pages(cube_files(spark, body)))
    assert cells.filter("v = pos - 1").count() == 40000


def test_malformed_metadata_is_treated_as_missing(spark):
    bodies = [
        '{"classificacoes": "none", "nivelTerritorial": {"Administrativo": ["N3"]}}',
        '{"classificacoes": [7, {"id": 2}, {"nome": "x"}], "periodicidade": 4}',
        '{"classificacoes": []} {}',
        "null",
    ]
    metadata = table(spark, "tabela_id string, body string", list(zip("abcd", bodies)))
    assert_rows(
        build_cube_catalog(metadata),
        [
            ("a", True, None, "n3", ""),
            ("b", True, None, "n1", "/c2/4,5"),
            ("c", False, None, None, None),
            ("d", False, None, None, None),
        ],
    )


def test_revisions_are_distinguished_from_duplicates(spark, sources):
    def make_cube_file(file_id: int, *values: str) -> dict:
        cells = [
            (str(state), "202001", "8101", "4", value)
            for state, value in enumerate(values)
        ]
        return earnings_file(file_id, *cells)

    source = sources(
        cube_files=[
            make_cube_file(2, "90", "5,5", "..."),
            make_cube_file(1, "100", "5.5", "7"),
        ]
    )
    assert_rows(cube_revisions(spark, source), [("5436", 3, 2, 1, 10)])


def test_reads_cube_files_from_download_directory(spark, tmp_path):
    for folder, downloaded_at, wage in [("newer", 2000, "300"), ("older", 1000, "200")]:
        cells = [
            ("41", "202001", "8101", "4", wage),
            ("41", "202001", "8101", "5", "100"),
        ]
        path = tmp_path / "cube_files" / folder / "pnad_5436.json"
        path.parent.mkdir(parents=True)
        path.write_text(earnings_file(0, *cells)["body"], encoding="utf-8")
        os.utime(path, (downloaded_at, downloaded_at))
    source = str(tmp_path)
    assert_rows(
        jobs.wage_gap_by_state(spark, source), [(41, "Nome 41", 202001, 100, 250, 150)]
    )
    assert_rows(stream_survey_wage_gap(spark, source), [(41, 202001, 100, 300, 200)])
