"""Data quality checks for downloaded cube files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.codes import MISSING_MARKERS
from laborfisc.functions.arithmetic import percent_above
from laborfisc.functions.text import parse_number
from laborfisc.sources.cubes import (
    filter_cube_files,
    page_cells,
    parse_pages,
    with_role_keys,
)


def cube_file_audit(files: DataFrame) -> DataFrame:
    """Report each file's parse status, its state, period and sex keys, and value counts by type.

    Counts are computed in the task that parses the file, which avoids a shuffle.
    """
    pages = with_role_keys(parse_pages(files)).selectExpr(
        "file_id",
        "CASE WHEN cells IS NULL THEN 'unreadable' WHEN size(cells) = 0 THEN 'no_cells'"
        " ELSE 'ok' END AS status",
        "uf_cod_key AS uf_key",
        "periodo_key",
        "sexo_cod_key AS sexo_key",
        "coalesce(transform(cells, cell -> cell.fields['V']), array()) AS texts",
    )
    values_by_metric = {
        "n_cells": F.col("texts"),
        "n_numbers": F.filter("texts", lambda text: parse_number(text).isNotNull()),
        "n_missing": F.filter("texts", lambda text: text.isin(*MISSING_MARKERS)),
    }
    counts = {
        name: F.size(values).cast("bigint") for name, values in values_by_metric.items()
    }
    n_invalid = F.expr("n_cells - n_numbers - n_missing")
    return pages.withColumns(counts).withColumn("n_junk", n_invalid).drop("texts")


def summarize_cube_revisions(files: DataFrame) -> DataFrame:
    """Count, per cube, the numeric cells downloaded more than once and those whose value changed.

    These revisions explain the difference between tables that average all downloads and tables
    that use the latest. `mean_revision_pct` is the mean absolute percentage change from a revised
    cell's first download to its last. Each file is one download; if a cell is duplicated within a
    file, its last numeric value is used.
    """
    cell_keys = ["tabela_id", "coordinates"]
    cells = page_cells(parse_pages(filter_cube_files(files))).withColumn(
        "valor", parse_number("v")
    )
    downloads = cells.filter("valor IS NOT NULL").groupBy(*cell_keys, "file_id")
    change_pct = percent_above(
        F.max_by("valor", "file_id"), F.min_by("valor", "file_id")
    )
    cell_stats = (
        downloads.agg(F.max_by("valor", "pos").alias("valor"))
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("downloads"),
            (F.min("valor") < F.max("valor")).alias("revised"),
            F.abs(change_pct).alias("change_pct"),
        )
    )
    return cell_stats.groupBy("tabela_id").agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.col("downloads") > 1).alias("n_repeated"),
        F.count_if("revised").alias("n_revised"),
        F.avg(F.when(F.col("revised"), F.col("change_pct"))).alias("mean_revision_pct"),
    )
