"""Tables that compare the yearly employment stock with hires and separations.

Both registers are aggregated to their shared keys before joining, so each join key appears only
a few times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import (
    exact_mean,
    percent,
    percent_above,
    ratio,
    sum_or_zero,
)
from laborfisc.functions.labels import occupation_group, sector
from laborfisc.functions.text import parse_integer
from laborfisc.labour.measures import (
    WAGE_COL,
    hires_and_separations,
    hiring_wage,
    of_men,
    of_women,
)

GROUP_KEYS = ["sigla_uf", "ano", "sexo", "faixa_etaria", "cbo_grupamento"]


def build_labour_consolidated(links: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute stock, wages, gap and flow by state, year, sex, age band and major occupation group."""
    joined = _aggregate_stock(links).join(
        _aggregate_flow(movements), GROUP_KEYS, "full"
    )
    return joined.fillna(0, ["pessoas_ocupadas", "saldo_empregos"])


def build_quarterly_panel(
    links: DataFrame,
    movements: DataFrame,
    informality: DataFrame,
    state_lookup: DataFrame,
) -> DataFrame:
    """Build the consolidated table by quarter, with the survey's informality rate by state and sex.

    Groups with links get all four quarters, each repeating the yearly stock, wage and gap. Other
    groups get only quarters with movements. The survey and lookup joins neither add nor drop rows.
    """
    stock = _aggregate_stock(links).withColumn(
        "trimestre", F.explode(F.lit([1, 2, 3, 4]))
    )
    movements_with_quarter = movements.withColumn(
        "trimestre", F.expr("int((mes + 2) DIV 3)")
    )
    states = state_lookup.select(
        F.col("sigla").alias("sigla_uf"),
        parse_integer("id_uf").alias("uf_cod"),
        F.col("nome").alias("uf_nome"),
    )
    return (
        stock.join(
            _aggregate_flow(movements_with_quarter, "trimestre"),
            [*GROUP_KEYS, "trimestre"],
            "full",
        )
        .fillna(0, ["pessoas_ocupadas", "saldo_empregos"])
        .join(states.distinct(), "sigla_uf", "left")
        .withColumn("periodo", F.expr("ano * 100 + trimestre"))
        .join(informality, ["uf_cod", "periodo", "sexo"], "left")
        .select(
            *("sigla_uf", "uf_cod", "uf_nome", "ano", "trimestre"),
            *(
                "sexo",
                "faixa_etaria",
                "cbo_grupamento",
                "rendimento_medio",
                "pessoas_ocupadas",
            ),
            *(
                "taxa_informalidade",
                "gap_salarial_pct",
                "saldo_empregos",
                "salario_medio_admissao",
            ),
        )
    )


def build_municipality_profile(
    links: DataFrame, movements: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Join a year's formal jobs, wages and net hires to census earnings by municipality and sex."""
    keys = ["id_municipio", "sexo"]
    stock, flow = (
        df.filter(all_not_null(*keys)).groupBy(*keys) for df in (links, movements)
    )
    gap_cols = {
        "gap_formal_pct": _wage_gap_over_window("salario_medio", keys),
        "gap_censo_pct": _wage_gap_over_window("rendimento_censo", keys),
    }
    return (
        stock.agg(
            F.count("*").alias("n_vinculos"),
            exact_mean(WAGE_COL).alias("salario_medio"),
        )
        .join(flow.agg(F.sum("saldo_movimentacao").alias("saldo")), keys, "full")
        .join(earnings, keys, "full")
        .fillna(0, ["n_vinculos", "saldo"])
        .withColumns(gap_cols)
    )


def compute_stock_and_flow(
    links: DataFrame, movements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count links (`estoque`) and net hires (`saldo`) per key and year; an unmatched side is null."""
    stock, flow = (
        df.filter(all_not_null(*keys)).groupBy(*keys, "ano")
        for df in (links, movements)
    )
    return stock.agg(F.count("*").alias("estoque")).join(
        flow.agg(F.sum("saldo_movimentacao").alias("saldo")), [*keys, "ano"], "full"
    )


def stock_flow_extension(
    links: DataFrame, movements: DataFrame, years: Sequence[int] = range(2020, 2026)
) -> DataFrame:
    """Compute jobs per state, sex and year, extending the last published stock with net hires."""
    keys = ["sigla_uf", "sexo"]
    published_year = F.when(F.isnotnull("estoque"), F.col("ano"))
    yearly_totals = compute_stock_and_flow(links, movements, keys).select(
        *keys,
        "estoque",
        "saldo",
        F.col("ano").alias("source_year"),
        F.max(published_year).over(Window.partitionBy()).alias("last_published"),
    )
    contribution = F.expr(
        "CASE WHEN source_year = least(ano, last_published) THEN estoque"
        " WHEN source_year > last_published AND source_year <= ano THEN saldo END"
    )
    return (
        yearly_totals.withColumn("ano", F.explode(F.lit(list(years))))
        .withColumn(
            "origem", F.expr("if(ano <= last_published, 'observed', 'extended')")
        )
        .groupBy(*keys, "ano", "origem")
        .agg(
            sum_or_zero(contribution).alias("jobs"),
            F.count("estoque").alias("years_with_links"),
        )
        .filter("years_with_links > 0")
        .selectExpr(*keys, "ano", "jobs AS estoque", "origem")
    )


def compute_sector_turnover(links: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute yearly turnover: the mean of hires and separations as a percentage of opening stock."""
    keys = ["ano", "setor", "sexo"]
    stock, flow = (
        df.filter(all_not_null("cnae_2_subclasse", "sexo"))
        .withColumn("setor", sector("cnae_2_subclasse"))
        .groupBy(*keys)
        for df in (_shift_to_next_year(links), movements)
    )
    mean_movements = (F.col("admissoes") + F.col("desligamentos")) / 2
    return (
        flow.agg(*hires_and_separations())
        .join(stock.agg(F.count("*").alias("estoque_inicial")), keys, "left")
        .fillna(0, "estoque_inicial")
        .withColumn("turnover_pct", percent(mean_movements, "estoque_inicial"))
    )


def hiring_wage_against_stock(links: DataFrame, movements: DataFrame) -> DataFrame:
    """Compare hiring wages with the prior year's mean wage in the same occupation and municipality.

    Hires that share a benchmark are pre-aggregated, since their ratios have the same denominator.
    """
    join_keys = ["ano", "id_municipio", "cbo_2002"]
    benchmarks = (
        _shift_to_next_year(links)
        .filter(f"{WAGE_COL} > 0 AND id_municipio != '' AND cbo_2002 != ''")
        .groupBy(*join_keys)
        .agg(exact_mean(WAGE_COL).alias("benchmark"))
    )
    hires = (
        movements.filter(hiring_wage() > 0)
        .filter(all_not_null("sigla_uf", "sexo"))
        .groupBy(*join_keys, "sigla_uf", "sexo")
        .agg(F.count("*").alias("n"), F.sum("salario_mensal").alias("wages"))
    )
    matched_count = sum_or_zero(F.when(F.isnotnull("benchmark"), F.col("n")))
    return (
        hires.join(benchmarks, join_keys, "left")
        .groupBy("ano", "sigla_uf", "sexo")
        .agg(
            F.sum("n").alias("n_hires"),
            matched_count.alias("n_matched"),
            ratio(F.sum(ratio("wages", "benchmark")), matched_count).alias(
                "mean_ratio"
            ),
        )
    )


def _group_by_segment(df: DataFrame, *extra_keys: str) -> GroupedData:
    valid_rows = df.filter(all_not_null("sigla_uf", "sexo", "faixa_etaria"))
    with_occupation_group = valid_rows.withColumn(
        "cbo_grupamento", occupation_group("cbo_2002")
    )
    return with_occupation_group.groupBy(*GROUP_KEYS, *extra_keys)


def _aggregate_stock(links: DataFrame) -> DataFrame:
    stock = _group_by_segment(
        links.withColumnRenamed("faixa_etaria_calculada", "faixa_etaria")
    ).agg(
        F.count("*").alias("pessoas_ocupadas"),
        exact_mean(WAGE_COL).alias("rendimento_medio"),
    )
    return stock.withColumn(
        "gap_salarial_pct", _wage_gap_over_window("rendimento_medio", GROUP_KEYS)
    )


def _aggregate_flow(movements: DataFrame, *extra_keys: str) -> DataFrame:
    return _group_by_segment(movements, *extra_keys).agg(
        F.sum("saldo_movimentacao").alias("saldo_empregos"),
        exact_mean(hiring_wage()).alias("salario_medio_admissao"),
    )


def _wage_gap_over_window(wage_col: str, keys: Sequence[str]) -> Column:
    """Return the unrounded wage gap between rows whose keys differ only by sex."""
    window = Window.partitionBy(*[key for key in keys if key != "sexo"])
    return percent_above(
        *(F.max(sex_filter(wage_col)).over(window) for sex_filter in (of_men, of_women))
    )


def _shift_to_next_year(links: DataFrame) -> DataFrame:
    """Increment the year, since the 31 December stock is the next year's opening stock."""
    return links.withColumn("ano", F.col("ano") + 1)
