"""Per-variable indicators computed from raw household survey and census cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import percent
from laborfisc.labour.measures import of_men, of_women
from laborfisc.labour.silver import normalize_survey

SERIES_KEYS = ("uf_cod", "periodo", "sexo")


def informality_rate(
    cells: DataFrame,
    employed_code: str = codes.EMPLOYED_VARIABLE,
    informal_code: str = codes.INFORMAL_VARIABLE,
) -> DataFrame:
    """Compute informal workers as a percentage of the employed, per state, quarter and sex.

    Duplicate downloads of a cell are averaged, not summed.
    """
    variable = F.col("variavel")
    value = F.col("valor")
    return (
        _select_variable_values(cells, employed_code, informal_code)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.avg(F.when(variable == employed_code, value)).alias("ocupados"),
            F.avg(F.when(variable == informal_code, value)).alias("informais"),
        )
        .withColumn("taxa_informalidade", percent("informais", "ocupados"))
    )


def get_latest_values(
    cells: DataFrame, variable: str = codes.USUAL_EARNINGS_VARIABLE
) -> DataFrame:
    """Return the most recently downloaded value per state, quarter and sex.

    Cells are ordered by file, then by position within the file. Null values are ignored.
    """
    latest_value = F.max_by("valor", F.struct("file_id", "pos")).alias("valor")
    return (
        _select_variable_values(cells, variable).groupBy(*SERIES_KEYS).agg(latest_value)
    )


def pivot_census_by_sex(cells: DataFrame, year: int = codes.CENSUS_YEAR) -> DataFrame:
    """Return the latest values for men and women per cube, territory, variable and `categoria`.

    `women_per_100_men` is a headcount ratio for population variables and relative pay for
    earnings variables.
    """
    keys = ["tabela_id", "nivel", "territorio", "variavel", "categoria"]
    normalized = normalize_survey(cells, *keys[1:], "file_id", "pos")
    download_order = F.struct("file_id", "pos")
    return (
        normalized.filter((F.col("periodo") == year) & all_not_null("sexo", "valor"))
        .groupBy(*keys)
        .agg(
            F.max_by("valor", of_men(download_order)).alias("valor_masculino"),
            F.max_by("valor", of_women(download_order)).alias("valor_feminino"),
        )
        .withColumn("women_per_100_men", percent("valor_feminino", "valor_masculino"))
    )


def get_municipality_earnings(
    cells: DataFrame, year: int = codes.CENSUS_YEAR
) -> DataFrame:
    """Return the most recently downloaded census mean earnings per municipality and sex."""
    is_municipality = (F.col("nivel") == f"n{codes.MUNICIPALITY_LEVEL}") & all_not_null(
        "municipio_cod"
    )
    earnings_cells = cells.filter(
        is_municipality & (F.col("variavel") == codes.MEAN_EARNINGS_VARIABLE)
    )
    return (
        normalize_survey(earnings_cells, "municipio_cod", "file_id", "pos")
        .filter((F.col("periodo") == year) & all_not_null("sexo", "valor"))
        .groupBy(F.col("municipio_cod").alias("id_municipio"), "sexo")
        .agg(F.max_by("valor", F.struct("file_id", "pos")).alias("rendimento_censo"))
    )


def _select_variable_values(cells: DataFrame, *variables: str) -> DataFrame:
    filtered = cells.filter(F.col("variavel").isin(*variables))
    normalized = normalize_survey(filtered, "variavel", "file_id", "pos")
    return normalized.filter(all_not_null(*SERIES_KEYS, "valor"))
