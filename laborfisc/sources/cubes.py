"""Parse statistical cubes: JSON pages containing a header object followed by cell objects.

Dimension order varies between pages. Each header is resolved once, in the task that parses the
page, so mixed layouts are read in a single scan without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from laborfisc import codes
from laborfisc.functions.text import fold_accents
from laborfisc.sources.schemas import BIGINT, INT, TEXT, struct

# File name prefixes for the household survey and the census.
SURVEY = "pnad"
CENSUS = "censo"

PAGE_SCHEMA = struct(
    file_id=BIGINT,
    tabela_id=TEXT,
    header=MapType(TEXT, TEXT),
    cells=ArrayType(struct(pos=INT, fields=MapType(TEXT, TEXT))),
)

# Dimension roles in order of precedence. Each maps to a regex for the normalized header text and a
# flag for whether the field holds a code (True) or a name (False).
ROLES = {
    "uf_cod": ("unidade da federacao", True),
    "uf_nome": ("unidade da federacao", False),
    "regiao_cod": ("grande regiao", True),
    "regiao_nome": ("grande regiao", False),
    "periodo": ("trimestre|^ano ", True),
    "sexo_cod": ("sexo", True),
    "variavel": ("variavel", True),
    "municipio_cod": ("municipio", True),
    "pais_cod": ("^(pais|brasil) ", True),
}

# Maps each territorial level to the role that identifies a cell's territory.
_TERRITORY_ROLES = {
    codes.REGION_LEVEL: "regiao_cod",
    codes.STATE_LEVEL: "uf_cod",
    codes.MUNICIPALITY_LEVEL: "municipio_cod",
}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for a flat JSON object's contents: no brackets (fast), or only inside strings (slower).
_NO_BRACKETS = r"[^{}\[]*+"
_BRACKETS_ONLY_IN_STRINGS = r'(?:[^{}\["]++|"(?:[^"\\]++|\\.)*+")*+'


def filter_cube_files(files: DataFrame) -> DataFrame:
    """Keep files whose names match a household survey or census cube."""
    return files.filter(_has_prefix(SURVEY) | _has_prefix(CENSUS))


def filter_files_by_name(
    files: DataFrame, prefix: str, cubes: Sequence[str] | None = None
) -> DataFrame:
    """Keep files named `<prefix>_<cube>.json` for the given cubes, or for all cubes if None."""
    if cubes is None:
        return files.filter(_has_prefix(prefix))
    return files.filter(
        F.col("file_name").isin([f"{prefix}_{cube}.json" for cube in cubes])
    )


def parse_pages(files: DataFrame) -> DataFrame:
    """Parse each file into one `PAGE_SCHEMA` row; header and cells are null if the body is invalid.

    A valid body is a JSON array of one or more flat objects. `from_json` alone accepts nested
    values, null items and trailing text, so the structure is also validated with a regex.
    """
    is_flat = _is_array_of_objects(_NO_BRACKETS) | _is_array_of_objects(
        _BRACKETS_ONLY_IN_STRINGS
    )
    records = F.when(
        is_flat, F.from_json("body", "array<map<string,string>>", STRICT_JSON)
    )
    # `explode` acts as a pushdown barrier, so downstream filters do not parse the JSON again.
    return files.withColumn("records", F.explode(F.array(records))).selectExpr(
        "file_id",
        "regexp_extract(file_name, '(?s)^[^_]*_(.*)[.]json$', 1) AS tabela_id",
        "get(records, 0) AS header",
        "transform(slice(records, 2, size(records)),"
        " (fields, i) -> named_struct('pos', i + 1, 'fields', fields)) AS cells",
    )


def survey_pages(files: DataFrame, *cubes: str) -> DataFrame:
    """Parse the pages of the given household survey cubes, or all of them if none are given."""
    return parse_pages(filter_files_by_name(files, SURVEY, cubes or None))


def with_role_keys(pages: DataFrame) -> DataFrame:
    """Add a `<role>_key` column per role with the smallest matching header key, or null.

    `headings` maps each dimension key to its normalized header text.
    """
    dimensions = F.expr("map_filter(header, (key, text) -> startswith(key, 'D'))")
    headings = F.transform_values(dimensions, lambda _, text: fold_accents(text))
    when_clauses = " ".join(
        f"WHEN text RLIKE '{pattern}' AND endswith(key, 'C') = {is_code} THEN '{role}'"
        for role, (pattern, is_code) in ROLES.items()
    )
    roles = F.expr(
        f"transform_values(headings, (key, text) -> CASE {when_clauses} END)"
    )
    key_exprs = [
        f"array_min(map_keys(map_filter(roles, (key, role) -> role = '{role}'))) AS {role}_key"
        for role in ROLES
    ]
    return (
        pages.withColumn("headings", headings)
        .withColumn("roles", roles)
        .selectExpr("*", *key_exprs)
    )


def page_cells(pages: DataFrame) -> DataFrame:
    """Return one row per cell: position, raw `fields`, and level, value and roles as strings.

    `coordinates` identifies an observation within a cube regardless of page layout. It holds sorted
    pairs of normalized heading and code, e.g. 'ano (codigo)=2022;sexo (codigo)=4'. `categoria` uses
    the same format for dimensions without a role, such as occupation.
    """

    def build_coordinates_expr(keys_expr: str) -> str:
        pair_expr = "concat(ifnull(headings[key], ''), '=', ifnull(fields[key], ''))"
        code_keys = f"filter({keys_expr}, key -> key RLIKE '^D[0-9]+C$')"
        return (
            f"array_join(sort_array(transform({code_keys}, key -> {pair_expr})), ';')"
        )

    cells = (
        with_role_keys(pages)
        .select("*", F.inline_outer("cells"))
        .filter("pos IS NOT NULL")
    )
    role_keys = ", ".join(f"{role}_key" for role in ROLES)
    category_keys = f"array_except(map_keys(headings), array({role_keys}))"
    return cells.withColumn("territorio", _territory(F.col("fields"))).selectExpr(
        "file_id",
        "pos",
        "tabela_id",
        "header",
        "fields",
        "concat('n', fields['NC']) AS nivel",
        "territorio",
        "fields['V'] AS v",
        *[f"fields[{role}_key] AS {role}" for role in ROLES],
        f"{build_coordinates_expr(category_keys)} AS categoria",
        f"{build_coordinates_expr('map_keys(headings)')} AS coordinates",
    )


def slice_pages(
    pages: DataFrame,
    nivel: Column,
    territories: Column,
    periods: Column,
    by_sex: Column,
) -> DataFrame:
    """Filter cells by level, territory and period, dropping pages with no matching cells.

    The arguments may vary by page. The territory filter is ignored at country level. When `by_sex`
    is true, only cells for men and women are kept, excluding their combined total.
    """

    def matches_slice(cell: Column) -> Column:
        fields = cell["fields"]
        level = fields["NC"]
        return (
            (F.concat(F.lit("n"), level) == nivel)
            & (
                (level == codes.COUNTRY_LEVEL)
                | F.array_contains(territories, _territory(fields))
            )
            & F.array_contains(periods, _role_value(fields, "periodo"))
            & (~by_sex | _role_value(fields, "sexo_cod").isin(*codes.CUBE_SEXES))
        )

    non_empty_slices = F.filter(
        F.array(F.filter("cells", matches_slice)), lambda cells: F.size(cells) > 0
    )
    return with_role_keys(pages).select(
        "file_id", "tabela_id", "header", F.explode(non_empty_slices).alias("cells")
    )


def _has_prefix(prefix: str) -> Column:
    file_name = F.col("file_name")
    return file_name.startswith(f"{prefix}_") & file_name.endswith(".json")


def _is_array_of_objects(members_pattern: str) -> Column:
    object_pattern = rf"\s*\{{{members_pattern}\}}\s*"
    return F.rlike(
        "body", F.lit(rf"^\s*\[{object_pattern}(?:,{object_pattern})*+\]\s*\z")
    )


def _role_value(fields: Column, role: str) -> Column:
    return F.try_element_at(fields, f"{role}_key")


def _territory(fields: Column) -> Column:
    map_args = ", ".join(
        f"'{level}', {role}_key" for level, role in _TERRITORY_ROLES.items()
    )
    return F.try_element_at(
        fields, F.try_element_at(F.expr(f"map({map_args})"), fields["NC"])
    )
