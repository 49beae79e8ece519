"""Builders for synthetic source data used in tests, including intentionally malformed files."""

import json
import random
import unicodedata
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from laborfisc.codes import TAXES
from laborfisc.sources.schemas import SOURCES

HEADINGS = {
    "uf": "Unidade da Federação",
    "region": "Grande Região",
    "town": "Município",
    "country": "País",
    "quarter": "Trimestre",
    "year": "Ano",
    "variable": "Variável",
    "sex": "Sexo",
    "education": "Nível de instrução",
    "occupation": "Ocupação",
    "race": "Cor ou raça",
}
LEVELS = {"country": "1", "region": "2", "uf": "3", "town": "6"}


def money(amount) -> Decimal | None:
    return None if amount is None else round(Decimal(str(amount)), 2)


def link(wage=1000, education=7, **columns) -> dict:
    """Build an employment link row. Defaults to an active link for a man in PR in 2020."""
    return {
        "ano": 2020,
        "sigla_uf": "PR",
        "id_municipio": "4100001",
        "sexo": 1,
        "idade": 30,
        "cbo_2002": "010105",
        "cnae_2_subclasse": "0161099",
        "vinculo_ativo_3112": "1",
        "valor_remuneracao_media": money(wage),
        "grau_instrucao_apos_2005": education,
    } | columns


def movement(wage=1000, balance=1, **columns) -> dict:
    """Build a movement row. Defaults to a man hired in PR in January 2020."""
    return {
        "ano": 2020,
        "mes": 1,
        "sigla_uf": "PR",
        "id_municipio": "4100001",
        "sexo": 1,
        "idade": 30,
        "cbo_2002": "010105",
        "cnae_2_subclasse": "0161099",
        "saldo_movimentacao": balance,
        "salario_mensal": money(wage),
    } | columns


def tax_return(year: int, month: int | None, state: str | None, **amounts) -> dict:
    taxes = {tax: money(amount) for tax, amount in amounts.items()}
    return {"ano": year, "mes": month, "sigla_uf": state, "id_unidade": 1} | taxes


def cube_body(dimensions: list[str], cells: list[tuple], format_heading=str) -> str:
    """Build a cube page as JSON. Each cell holds one code per dimension, followed by its value."""
    level = next(LEVELS[name] for name in dimensions if name in LEVELS)
    records = [{"NC": "Nível Territorial (Código)", "V": "Valor"}]
    records += [{"NC": level, "V": cell[-1]} for cell in cells]
    for index, name in enumerate(dimensions):
        code_key = f"D{index + 1}C"
        name_key = f"D{index + 1}N"
        heading = HEADINGS[name]
        records[0] |= {
            code_key: format_heading(f"{heading} (Código)"),
            name_key: format_heading(heading),
        }
        for record, cell in zip(records[1:], cells):
            record |= {code_key: cell[index], name_key: f"Nome {cell[index]}"}
    return json.dumps(records, ensure_ascii=False)


def cube_file(file_id: int, name: str, dimensions: str, *cells: tuple) -> dict:
    """Build a cube file row. `dimensions` is an ordered, space-separated list of names."""
    body = cube_body(dimensions.split(), list(cells))
    return {"file_id": file_id, "file_name": f"{name}.json", "body": body}


def metadata(
    cube_id: str, frequency: str, levels: list[str], classifications: list[int]
) -> dict:
    body = {
        "periodicidade": {"frequencia": frequency},
        "nivelTerritorial": {"Administrativo": levels},
        "classificacoes": [
            {"id": classification_id} for classification_id in classifications
        ],
    }
    return {"tabela_id": cube_id, "body": json.dumps(body)}


def request(request_id: int, **columns) -> dict:
    """Build a cube request row. Defaults to men's and women's earnings in state 41 in Q1 2020."""
    return {
        "request_id": request_id,
        "tabela_id": "5436",
        "nivel": "n3",
        "territorios": "41",
        "periodos": "202001",
        "classificacoes": "/c2/4,5",
    } | columns


def earnings_file(file_id: int, *cells: tuple) -> dict:
    """Build an earnings cube file row from (state, quarter, variable, sex, value) cells."""
    body = cube_body(["uf", "quarter", "variable", "sex"], list(cells))
    return {"file_id": file_id, "file_name": "pnad_5436.json", "body": body}


DIRECTORY = [
    {"sigla": "PR", "id_uf": "41", "nome": "Paraná", "regiao": "Sul"},
    {"sigla": "PR", "id_uf": "41", "nome": "Paraná", "regiao": "Sul"},
    {"sigla": "SC", "id_uf": "42", "nome": None, "regiao": None},
    {"sigla": "RJ", "id_uf": "33", "nome": "Rio de Janeiro", "regiao": "Sudeste"},
    {"sigla": "SP", "id_uf": "35", "nome": "São Paulo", "regiao": "Sudeste"},
]


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Append rows to the tables in `source_dir`, writing one new Parquet file per table."""
    for name, rows in tables.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, to_arrow_schema(SOURCES[name]))
        # Write to a temporary file, then rename, so a running stream never reads a partial file.
        pq.write_table(table, table_dir / "_draft")
        (table_dir / "_draft").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(source_dir)


def edge_case_sources(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all source tables with low cardinality to get ties, zeros and single-sex groups."""
    rng = random.Random(seed)
    choice = rng.choice
    states = ["PR", "PR", "PR", "SC", "SP", "RJ", "pr", "", "EX", None]
    wages = [None, 0, -50, 0.01, 1045, 1045, 1045, 1500, 2000.5, 3333.33, 90000]

    def generate_worker() -> dict:
        return {
            "wage": choice([choice(wages), rng.randrange(100000, 900000) / 100]),
            "sigla_uf": choice(states),
            "id_municipio": choice(["1", "1", "2", "", None]),
            "sexo": choice([1, 1, 1, 2, 2, 3, 3, 9, None]),
            "idade": choice(
                [choice([None, -1, 0, 1, 17, 18, 120, 121]), rng.randrange(18, 66)]
            ),
            "cbo_2002": choice(
                ["010105"] * 4 + ["623110", "10105", "010105 ", 'a,"b"', "", None]
            ),
            "cnae_2_subclasse": choice(
                ["4711302"] * 3
                + [
                    "0161099",
                    "161099",
                    " 161099 ",
                    "3400000",
                    "-5",
                    "7",
                    "1x",
                    "n/d",
                    "",
                    None,
                ]
            ),
        }

    links = [
        link(
            ano=choice([2019, 2020, 2021, 2023]),
            education=choice([1, 3, 7, 7, 9, 11, 12, -1, None]),
            vinculo_ativo_3112=choice(["1"] * 8 + ["0", "Sim", None]),
            **generate_worker(),
        )
        for _ in range(2500)
    ]
    movements = [
        movement(
            ano=choice([2019, 2020, 2021, 2024]),
            mes=choice([1, 2, 12]),
            balance=choice([1, 1, 1, -1, -1, 0, 2, None]),
            indicador_fora_prazo=choice([0, 0, 1, None]),
            **generate_worker(),
        )
        for _ in range(1200)
    ]
    tax_returns = [
        tax_return(
            year,
            month,
            state,
            **{
                tax: choice([None, 0, -20, 100, rng.randrange(10**7) / 100])
                for tax in TAXES[:-2]
            },
            cofins=rng.randrange(1, 10**6),
        )
        for year in (2015, 2016, 2020, 2021, 2022, 2023, 2024)
        for month in range(1, 13 if year < 2024 else 4)
        for state in ["SP", choice(states), choice(states)]
    ]
    snapshots = [
        {
            "data_snapshot": day,
            "sigla": state,
            "nome": choice(["Paraná", "Paraná", "PARANÁ", None]),
            "regiao": choice(["Sul", "Sul", None]),
        }
        for day in [
            date(2015, 7, 1),
            date(2016, 1, 1),
            *(date(2020, m, m) for m in range(1, 9)),
        ]
        for state in rng.sample(["PR", "SC", "EX"], 2)
    ]
    return {
        "links": links + links[:300],
        "movements": movements + movements[:100],
        "revenue_wide": tax_returns + tax_returns[::9] + [tax_return(2017, 5, "SC")],
        "state_directory": DIRECTORY,
        "state_snapshots": snapshots + snapshots[::3],
        "population": [
            {
                "ano": year,
                "sigla_uf": state,
                "populacao": choice([None, 0, 1000, 70000]),
            }
            for year in (2021, 2022, 2024)
            for state in ("PR", "SP", "RJ")
        ],
        "bronze_files": _edge_case_extracts(),
        **_edge_case_cubes(rng),
    }


def _edge_case_extracts() -> list[dict]:
    bodies = {
        "caged_2020_1.csv": "\N{BYTE ORDER MARK}ano,mes,sexo,idade,salario_mensal,cbo_2002\r\n"
        '2020,1,3.0,24,"1500.5",010105\r\n\r\n2020,1,1,30,"1.500,50",x\r\n2020,1\r\n'
        "ano,mes,sexo,idade,salario_mensal,cbo_2002\r\n,,,,,\r\n",
        "caged_2021_2.csv": '"note","sexo","ano"\n"a, ""b""",1,2021\nc,2,2021\nc,2,2021,extra',
        "caged_teste_3.csv": "ano\n2020\n",
        "rais_2020_4.csv": "sexo,cbo_2002,ano,valor_remuneracao_media\n"
        '2,"0,1 ",2020,10\n1,"",2020,n/d\n1.5,7,2020,1\n',
        "rais_2020_5.csv": "ano,idade\n",
        "rais_2020_6.csv.tmp": "ano\n2020\n",
        "rais_2021_7.csv": "",
    }
    return [{"file_name": name, "body": body} for name, body in bodies.items()]


def _edge_case_cubes(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    members = {
        "uf": ["41", "41", "42", "35", "xx", None],
        "region": ["4", "4", "1"],
        "town": ["4100001", "2"],
        "country": ["1"],
        "quarter": ["201904", "202001", "202001", "202102", "2020"],
        "year": ["2010", "2022", "2022"],
        "variable": ["8101", "8101", "8102", "8202", "8204", "140", "140"],
        "sex": ["4", "4", "5", "5", "0"],
        "education": ["18837", "120715", "99713", "120704"],
    }
    values = [
        "0",
        "2500",
        " 12.5 ",
        "3500,25",
        "-8",
        "1e3",
        "-",
        "...",
        "",
        "2.318,4",
        "NaN",
        None,
    ]
    heading_formatters = [
        str,
        str.upper,
        lambda text: unicodedata.normalize("NFD", text),
    ]
    layouts = [
        ("pnad_5436", ["uf", "quarter", "variable", "sex"]),
        ("pnad_5436", ["sex", "variable", "uf", "sex", "quarter"]),
        ("pnad_4093", ["quarter", "uf", "sex", "variable"]),
        ("pnad_7322", ["region", "year", "variable", "sex", "education"]),
        ("pnad_9", ["town", "year", "variable"]),
        ("censo_10264", ["uf", "year", "variable", "sex", "education"]),
        ("censo_10266", ["country", "year", "variable"]),
        ("censo_10268", ["country", "sex", "year", "variable"]),
    ]
    pages = []
    for name, dimensions in layouts * 3:
        cells = [
            (*(choice(members[key]) for key in dimensions), choice(values))
            for _ in range(80)
        ]
        pages.append((name, cube_body(dimensions, cells, choice(heading_formatters))))
    valid_body = pages[0][1]
    invalid_bodies = [
        None,
        "",
        "[]",
        "try later",
        valid_body[:-30],
        valid_body + " x",
        cube_body(["uf"], []),
    ]
    pages += [("pnad_5436", body) for body in invalid_bodies]

    def build_metadata_body(
        frequency: str, levels: list[str], ids: list[int | None]
    ) -> str:
        return json.dumps(
            {
                "periodicidade": {"frequencia": frequency},
                "nivelTerritorial": {"Administrativo": levels},
                "classificacoes": [
                    {"id": classification_id} for classification_id in ids
                ],
            }
        )

    metadata = {
        "5436": build_metadata_body("trimestral", ["N1", "N3"], [2]),
        "7322": build_metadata_body("anual", ["N2"], [1568, None, 2, 2]),
        "10264": build_metadata_body("decenal", ["N3"], [2]),
        "10266": "{}",
        "10268": build_metadata_body("decenal", ["N1"], [2])[:-1],
        "4093": "[1]",
        "9": build_metadata_body("anual", ["N6", "País"], []),
        "10": None,
    }
    periods = [
        "201904-202102",
        "2020-2022",
        "2022,2022",
        "202001,2022",
        "2022-2020",
        "last",
        None,
    ]
    requests = [
        {
            "request_id": request_id,
            "tabela_id": choice([*metadata, "5436", "5436", "404"]),
            "nivel": choice(["n1", "n2", "n3", "n3", "N3", "n6", None]),
            "territorios": choice(["all", "41,42,41", "4", "4100001", "", None]),
            "periodos": choice(periods),
            "classificacoes": choice(
                ["/c2/4,5", "/c2/4,5/c1568/all", "/c02/c7/all", "", None]
            ),
        }
        for request_id in range(600)
    ]
    return {
        "cube_files": [
            {"file_id": file_id, "file_name": f"{name}.json", "body": body}
            for file_id, (name, body) in enumerate(pages)
        ],
        "cube_metadata": [
            {"tabela_id": cube_id, "body": body} for cube_id, body in metadata.items()
        ],
        "cube_requests": requests,
    }
