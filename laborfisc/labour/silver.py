"""Silver layer: normalize records from every source to consistent labels and types."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions.labels import age_band, decode
from laborfisc.functions.text import empty_to_null, parse_integer, parse_number
from laborfisc.sources.lake import Lake


def active(links: DataFrame) -> DataFrame:
    """Keep the employment links that were active on 31 December."""
    return links.filter("vinculo_ativo_3112 = '1'").drop("vinculo_ativo_3112")


def normalize_links(links: DataFrame) -> DataFrame:
    """Decode sex and add the age band. No rows are dropped, and codes are not trimmed or padded."""
    age = F.col("idade") if "idade" in links.columns else F.lit(None).cast("int")
    return links.withColumns(
        {
            "sexo": decode("sexo", codes.LINK_SEXES),
            **_nullify_empty_codes(),
            "faixa_etaria_calculada": age_band(age),
        }
    ).drop("faixa_etaria", "vinculo_ativo_3112")


def normalize_movements(movements: DataFrame) -> DataFrame:
    """Decode sex and replace age with its age band. No rows are dropped."""
    return movements.withColumns(
        {
            "sexo": decode("sexo", codes.MOVEMENT_SEXES),
            **_nullify_empty_codes(),
            "faixa_etaria": age_band("idade"),
        }
    ).drop("idade")


def normalize_survey(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast state-level and region-level cube cells to a common schema, keeping `extra_cols`.

    Cells with a missing or unparseable value are kept with a null `valor`.
    """
    return cells.select(
        "tabela_id",
        parse_integer("uf_cod").alias("uf_cod"),
        "uf_nome",
        parse_integer("regiao_cod").alias("regiao_cod"),
        "regiao_nome",
        parse_integer("periodo").alias("periodo"),
        "sexo_cod",
        decode("sexo_cod", codes.CUBE_SEXES).alias("sexo"),
        parse_number("v").alias("valor"),
        *extra_cols,
    )


def store_extracts(
    lake: Lake,
    table_name: str,
    parsed_df: DataFrame,
    normalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write valid lines of parsed CSV extracts to a silver table and invalid ones to its `rejects`.

    Each line is parsed once, and both outputs are written in a single commit.
    """
    is_invalid = F.col("flaw").isNotNull()
    normalized_df = normalize(parsed_df).withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "ano": F.when(~is_invalid, F.col("ano")),
        }
    )
    return lake.silver(table_name).replace_with_rejects(
        normalized_df, is_invalid, ["line", "flaw"], ["ano"]
    )


def _nullify_empty_codes() -> dict[str, Column]:
    return {
        col_name: empty_to_null(col_name)
        for col_name in ("cbo_2002", "cnae_2_subclasse")
    }
