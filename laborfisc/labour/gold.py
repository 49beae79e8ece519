"""The gold layer: the five indicator tables of a study, and their export.

Each table needs one scan and one shuffle of partial aggregates, so data skew by state or
occupation adds no cost.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.errors import MissingInputError
from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import percent, ratio, round_half_even, sum_or_zero
from laborfisc.functions.labels import decode, education_level, education_order, sector
from laborfisc.functions.text import parse_number
from laborfisc.labour import measures
from laborfisc.labour.measures import (
    EDUCATION_CODE_COL,
    WAGE_COL,
    of_women,
    compute_wage_gap,
)
from laborfisc.operators.stacking import row_counts
from laborfisc.sources.formats import REPORT_CSV
from laborfisc.sources.lake import Lake

log = logging.getLogger(__name__)

FLOW_KEYS = ("ano", "mes", "sigla_uf", "sexo", "faixa_etaria")

# Maps each gold table to its export theme, in export order.
THEMES = {
    "wage_gap_by_state": "Gap Salarial UF",
    "wage_gap_by_education": "Gap Escolaridade",
    "wage_gap_by_sector": "Gap Setor",
    "occupation_distribution": "Ocupacao",
    "job_flow_balance": "Vagas Saldo",
}

_EXPORT_SORT_KEYS = {
    "wage_gap_by_state": ("uf_cod", "uf_nome", "periodo"),
    "wage_gap_by_education": ("sigla_uf", "ano", "ordem"),
    "wage_gap_by_sector": ("sigla_uf", "ano", "setor", "sexo"),
    "occupation_distribution": ("ano", "sigla_uf", "cbo_2002", "sexo"),
    "job_flow_balance": FLOW_KEYS,
}


def wage_gap_by_state(survey: DataFrame) -> DataFrame:
    """Compute mean earnings by sex and the wage gap per state and quarter from the earnings cube.

    All input cells are weighted equally, with no filtering by variable and no deduplication of
    repeated downloads.
    """
    earnings = survey.filter(F.col("tabela_id") == codes.EARNINGS_CUBE_ID)
    return compute_wage_gap(earnings, ["uf_cod", "uf_nome", "periodo"], "valor")


def compute_female_share_by_education(cells: DataFrame) -> DataFrame:
    """Compute the percentage of women at each education level, across all years and regions.

    Expects raw cells of the education cube, which stores variable, sex and level under fixed keys.
    """
    fields = F.col("fields")
    population = cells.filter(
        (F.col("tabela_id") == codes.EDUCATION_CUBE_ID)
        & (fields["D3C"] == codes.POPULATION_VARIABLE)
    ).select(
        decode(fields["D4C"], codes.CUBE_SEXES).alias("sexo"),
        decode(fields["D5C"], codes.CUBE_EDUCATION).alias("escolaridade"),
        parse_number("v", decimal_comma=False).alias("people"),
    )
    share = round_half_even(percent("women", "everyone"))
    return (
        population.dropna()
        .groupBy("escolaridade")
        .agg(
            F.sum(of_women("people")).alias("women"), F.sum("people").alias("everyone")
        )
        .filter("women IS NOT NULL")
        .select("escolaridade", share.alias("participacao_feminina_pct"))
    )


def education_gaps(links: DataFrame) -> DataFrame:
    """Compute the wage gap per state, year and education level. Unknown codes share a null level."""
    level = F.coalesce(education_level(EDUCATION_CODE_COL), F.lit(codes.UNKNOWN))
    with_education = links.filter(all_not_null(EDUCATION_CODE_COL)).withColumn(
        "escolaridade", level
    )
    return compute_wage_gap(with_education, ["sigla_uf", "ano", "escolaridade"]).select(
        "sigla_uf",
        "ano",
        F.nullif("escolaridade", F.lit(codes.UNKNOWN)).alias("escolaridade"),
        education_order("escolaridade").alias("ordem"),
        "salario_feminino",
        "salario_masculino",
        "gap_pct",
    )


def compute_wage_gap_by_education(
    links: DataFrame, survey_cells: DataFrame
) -> DataFrame:
    """Compute the wage gap per education level, with women's share from the survey if available."""
    gaps = education_gaps(links)
    # Safe to broadcast: at most one row per education level in the code list.
    shares = F.broadcast(compute_female_share_by_education(survey_cells))
    joined = gaps.join(shares, "escolaridade", "left")
    return joined.select(*gaps.columns, "participacao_feminina_pct")


def wage_gap_by_sector(links: DataFrame) -> DataFrame:
    """Compute jobs, mean wage and share by sex, plus the wage gap, per state, year and sector."""
    by_sex = _pivot_by_sex(
        links.withColumn("setor", sector("cnae_2_subclasse")),
        ["sigla_uf", "ano", "setor"],
    )
    with_gap = by_sex.withColumn("gap_pct", measures.gap_pct())
    return _unpivot_by_sex(with_gap, ["sigla_uf", "ano", "setor"], "gap_pct")


def occupation_distribution(links: DataFrame) -> DataFrame:
    """Compute jobs, mean wage and share by sex per year, state and occupation."""
    keys = ["ano", "sigla_uf", "cbo_2002"]
    return _unpivot_by_sex(_pivot_by_sex(links, keys), keys)


def wage_gap_by_age(links: DataFrame) -> DataFrame:
    """Compute the wage gap per state, year and age band."""
    with_age_band = links.withColumnRenamed("faixa_etaria_calculada", "faixa_etaria")
    return compute_wage_gap(with_age_band, ["sigla_uf", "ano", "faixa_etaria"])


def aggregate_flow_totals(movements: DataFrame) -> DataFrame:
    """Aggregate counts and sums for `job_flow_balance`. They are exactly additive across batches."""
    return (
        movements.filter(all_not_null(*FLOW_KEYS))
        .groupBy(*FLOW_KEYS)
        .agg(
            F.count("*").alias("n_movements"),
            *measures.hires_and_separations(),
            sum_or_zero("saldo_movimentacao").alias("saldo"),
            F.sum(measures.hiring_wage()).alias("hiring_wage_sum"),
            F.count(measures.hiring_wage()).alias("hiring_wage_count"),
        )
    )


def finalize_flow_balance(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the mean hiring wage from `aggregate_flow_totals` output, keeping `extra_cols`."""
    mean_hiring_wage = ratio("hiring_wage_sum", "hiring_wage_count").alias(
        "salario_medio_admissao"
    )
    return totals.select(
        *FLOW_KEYS, "admissoes", "desligamentos", "saldo", mean_hiring_wage, *extra_cols
    )


def job_flow_balance(movements: DataFrame) -> DataFrame:
    """Compute hires, separations, net jobs and mean hiring wage by month, state, sex and age band."""
    return finalize_flow_balance(aggregate_flow_totals(movements))


def store(lake: Lake, name: str, table: DataFrame) -> DataFrame:
    """Overwrite one of the five gold tables and return the stored data. Each file is sorted by key."""
    return lake.gold(name).replace(table.sortWithinPartitions(*_EXPORT_SORT_KEYS[name]))


def compute_control_totals(table: DataFrame) -> DataFrame:
    """Count a gold table's rows and sum its first wage column, per state and year."""
    wage_col = next(name for name in table.columns if name.startswith("salario"))
    if "uf_cod" in table.columns:
        state = F.col("uf_cod").cast("string")
        year = F.expr("int(left(periodo, 4))")
    else:
        state, year = F.col("sigla_uf"), F.col("ano")
    grouped = table.groupBy(state.alias("uf"), year.alias("ano"))
    return grouped.agg(
        F.count("*").alias("n_rows"), sum_or_zero(wage_col).alias("wage_sum")
    )


def find_missing_sexes(gaps: DataFrame) -> list[str]:
    """Return the sexes that have no non-null wage in a wage gap table."""
    counts = gaps.agg(F.count("salario_masculino"), F.count("salario_feminino")).first()
    return [sex for sex, count in zip((codes.MALE, codes.FEMALE), counts) if not count]


def warn_if_sex_missing(gaps: DataFrame) -> None:
    """Log a warning if either sex has no wages, which usually indicates unexpected sex codes."""
    if missing_sexes := find_missing_sexes(gaps):
        log.warning(
            "No earnings for %s in the whole input; every gap is null",
            " or ".join(missing_sexes),
        )


def export_gold_tables(lake: Lake) -> DataFrame:
    """Export the stored gold tables as a bundle with one CSV dataset per theme.

    Themes with no gold table are logged and skipped. Returns the row count per theme, computed
    from the exported data.
    """
    existing_names = [name for name in THEMES if lake.gold(name).exists()]
    if not existing_names:
        raise MissingInputError(f"There is no gold table to export under {lake.root}")
    skipped_themes = [
        theme for name, theme in THEMES.items() if name not in existing_names
    ]
    for theme in skipped_themes:
        log.warning("The theme '%s' is not exported: its gold table is missing", theme)

    folders = {name: THEMES[name].replace(" ", "_") for name in existing_names}
    tables = {folders[name]: lake.gold(name).read() for name in existing_names}
    exported = lake.bundle("export/labour_market", REPORT_CSV).replace(
        tables, skipped=skipped_themes
    )
    indexed_exports = {
        (position, theme): exported[folders[name]]
        for position, (name, theme) in enumerate(THEMES.items(), 1)
        if name in existing_names
    }
    return row_counts(["position", "theme"], indexed_exports)


def _pivot_by_sex(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    valid_links = links.filter(all_not_null(*keys, "sexo", WAGE_COL))
    return valid_links.groupBy(*keys).agg(
        *measures.headcounts(), *measures.mean_wages()
    )


def _unpivot_by_sex(
    pivoted: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    unpivoted = pivoted.selectExpr(
        "*",
        "n_feminino + n_masculino AS total_vinculos",
        f"stack(2, '{codes.FEMALE}', n_feminino, salario_feminino,"
        f" '{codes.MALE}', n_masculino, salario_masculino) AS (sexo, n_vinculos, salario_medio)",
    ).filter("n_vinculos > 0")
    share = round_half_even(percent("n_vinculos", "total_vinculos")).alias("share_pct")
    return unpivoted.select(
        *keys,
        "sexo",
        "n_vinculos",
        "salario_medio",
        "total_vinculos",
        share,
        *extra_cols,
    )
