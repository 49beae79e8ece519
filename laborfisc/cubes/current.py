"""Incrementally maintain the latest value of every cube observation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.functions.text import parse_number
from laborfisc.sources.cubes import filter_cube_files, page_cells, parse_pages
from laborfisc.sources.lake import Table

OBSERVATION_KEYS = ("tabela_id", "coordinates")


def merge_downloads(table: Table, files: DataFrame) -> DataFrame:
    """Upsert downloaded cells into the table, creating it if it does not exist.

    Each observation keeps its latest numeric cell by `file_id` and `pos`, or its latest cell if
    none is numeric. Both ordering columns are stored, so merges are idempotent and
    order-independent.
    """
    cells = page_cells(parse_pages(filter_cube_files(files))).select(
        *OBSERVATION_KEYS,
        *("nivel", "territorio", "periodo", "variavel", "sexo_cod"),
        F.col("fields")["MN"].alias("unidade"),
        parse_number("v").alias("valor"),
        "file_id",
        "pos",
    )
    if table.exists():
        cells = cells.unionByName(table.read())
    precedence = F.struct(F.isnotnull("valor"), "file_id", "pos")
    latest_cell = F.max_by(
        F.struct(*cells.drop(*OBSERVATION_KEYS).columns), precedence
    ).alias("current")
    return table.replace(
        cells.groupBy(*OBSERVATION_KEYS)
        .agg(latest_cell)
        .select(*OBSERVATION_KEYS, "current.*")
    )
