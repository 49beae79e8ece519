"""Pay equity within occupations and across the wage distribution, from normalized links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.codes import FEMALE
from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import percent, ratio
from laborfisc.labour.measures import (
    WAGE_COL,
    gap_pct,
    headcounts,
    mean_wages,
    filter_paid_links,
)
from laborfisc.operators.distribution import quantile_classes, with_ranks
from laborfisc.operators.ranking import top_n_per_group

_PERCENTILE_ACCURACY = 1000


def occupation_gap_ranking(
    links: DataFrame, top_n: int = 20, min_per_sex: int = 5
) -> DataFrame:
    """Return each year's `top_n` occupations by wage gap, requiring `min_per_sex` links per sex."""
    occupations = (
        filter_paid_links(links)
        .filter(all_not_null("cbo_2002"))
        .groupBy("ano", "cbo_2002")
        .agg(*headcounts(), *mean_wages())
        .filter(F.least("n_masculino", "n_feminino") >= min_per_sex)
        .withColumn("gap_pct", gap_pct())
    )
    top_occupations = top_n_per_group(
        occupations, "ano", top_n, F.desc("gap_pct"), "cbo_2002"
    )
    return top_occupations.select(
        "ano", "position", "cbo_2002", "n_masculino", "n_feminino", "gap_pct"
    )


def compute_occupational_segregation(links: DataFrame) -> DataFrame:
    """Compute Duncan's dissimilarity index per state and year.

    The index is the fraction of women who would have to change occupation to match the
    occupational distribution of men.
    """
    keys = ["sigla_uf", "ano"]
    valid_links = links.filter(all_not_null(*keys, "cbo_2002", "sexo"))
    occupations = valid_links.groupBy(*keys, "cbo_2002").agg(*headcounts())
    totals = occupations.groupBy(*keys).agg(
        F.sum("n_masculino").alias("men"), F.sum("n_feminino").alias("women")
    )
    share_difference = F.abs(ratio("n_masculino", "men") - ratio("n_feminino", "women"))
    dissimilarity = F.sum(share_difference) / 2
    return (
        occupations.join(totals, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_masculino").alias("n_masculino"),
            F.sum("n_feminino").alias("n_feminino"),
            F.count("*").alias("n_occupations"),
            F.when(dissimilarity > 1, 1.0)
            .otherwise(dissimilarity)
            .alias("dissimilarity"),
        )
    )


def wage_position_in_occupation(links: DataFrame) -> DataFrame:
    """Return each paid link with its exact wage rank within its occupation and year."""
    columns = ["ano", "sigla_uf", "cbo_2002", "sexo", WAGE_COL]
    valid_links = (
        filter_paid_links(links)
        .filter(all_not_null("ano", "cbo_2002"))
        .select(*columns)
    )
    return with_ranks(valid_links, ["ano", "cbo_2002"], WAGE_COL).select(
        *columns,
        F.col("n_group").alias("n_peers"),
        "n_below",
        ratio(WAGE_COL, "median").alias("ratio_to_median"),
    )


def compute_female_share_by_wage_decile(links: DataFrame) -> DataFrame:
    """Compute women's share of each exact wage decile per year. Tied wages share a decile."""
    deciles = quantile_classes(
        filter_paid_links(links),
        ["ano"],
        WAGE_COL,
        10,
        {"women": F.col("sexo") == FEMALE},
    )
    return deciles.withColumn("female_share_pct", percent("women", "n")).selectExpr(
        "ano",
        "quantile_class AS decile",
        "n AS n_vinculos",
        "lowest AS min_wage",
        "highest AS max_wage",
        "female_share_pct",
    )


def compute_wage_percentiles(links: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 wages per state, year and sex (rank error <= 0.5%)."""
    keys = ["sigla_uf", "ano", "sexo"]
    quantiles = F.percentile_approx(WAGE_COL, [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
    return (
        links.filter(all_not_null(*keys, WAGE_COL))
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .selectExpr(*keys, "n", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )
