"""Models that estimate the wage gap after controlling for worker and job characteristics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import percent_above, ratio, sum_or_zero
from laborfisc.functions.labels import education_level, sector
from laborfisc.labour.measures import (
    EDUCATION_CODE_COL,
    WAGE_COL,
    headcounts,
    of_men,
    of_women,
    filter_paid_links,
)
from laborfisc.operators.clustering import with_clusters
from laborfisc.operators.fixed_effects import factor_effects
from laborfisc.operators.raking import rake
from laborfisc.operators.regression import least_squares
from laborfisc.sources.scratch import materialize

BASE_YEAR = 2020
REFERENCE_CATEGORIES = {"education": "Médio completo", "sector": "Comércio"}


def compute_reweighted_wage_gap(
    links: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Compute the yearly gap before and after raking to men's age, education and sector margins."""
    margin_cols = ["faixa_etaria_calculada", "education", "sector"]
    cells = (
        _prepare_model_inputs(links)
        .groupBy("ano", *margin_cols)
        .agg(
            *headcounts(),
            sum_or_zero(of_men(WAGE_COL)).alias("male_pay"),
            sum_or_zero(of_women(WAGE_COL)).alias("female_pay"),
        )
    )
    weighted_cells = rake(
        cells, ["ano"], margin_cols, "n_feminino", "n_masculino", num_iterations
    )
    weight = F.col("weight")
    yearly_wages = weighted_cells.groupBy("ano").agg(
        ratio(F.sum("male_pay"), F.sum("n_masculino")).alias("salario_masculino"),
        ratio(F.sum("female_pay"), F.sum("n_feminino")).alias("salario_feminino"),
        ratio(
            F.sum(weight * F.col("female_pay")), F.sum(weight * F.col("n_feminino"))
        ).alias("salario_reweighted"),
    )
    return yearly_wages.filter(
        all_not_null("salario_masculino", "salario_feminino")
    ).withColumns(
        {
            "gap_pct": percent_above("salario_masculino", "salario_feminino"),
            "adjusted_gap_pct": percent_above(
                "salario_masculino", "salario_reweighted"
            ),
        }
    )


def fit_wage_equation(links: DataFrame) -> DataFrame:
    """Regress log wages on sex, age, year, education and sector; 'male' is the male wage premium."""
    terms = {
        "male": F.col("sexo") == codes.MALE,
        "age": F.col("idade"),
        "age_squared": F.expr("idade * idade / 100"),
        "year": F.col("ano") - BASE_YEAR,
    }
    coefficients = least_squares(
        _prepare_model_inputs(links), F.ln(WAGE_COL), terms, REFERENCE_CATEGORIES
    )
    return coefficients.select("term", "coefficient", "n")


def decompose_wage_gap(links: DataFrame, min_per_sex: int = 30) -> DataFrame:
    """Compute the Oaxaca-Blinder decomposition of each state's log wage gap.

    `explained` weights the male-female differences in age and education by the state's male
    coefficients; `unexplained` is the remainder.
    """
    workers = filter_paid_links(links).filter(_has_education_level())
    workers = workers.filter(all_not_null("sigla_uf", "faixa_etaria_calculada"))
    # Centering age at mid-career reduces collinearity without changing the predictions.
    centered_age = F.col("idade") - 40
    terms = {
        "age": centered_age,
        "age_squared": centered_age * centered_age,
        "education": F.col(EDUCATION_CODE_COL),
    }
    coefficients = least_squares(
        workers, F.ln(WAGE_COL), terms, by=["sigla_uf", "sexo"]
    )

    term_stats = F.struct("coefficient", "term_mean", "n", "is_unique")
    stats_by_term = coefficients.groupBy("sigla_uf", "term").agg(
        F.max(of_men(term_stats)).alias("men"),
        F.max(of_women(term_stats)).alias("women"),
    )
    # An OLS fit passes through the sample means, so these sums equal the mean log wages.
    raw_gap_sql = "sum(men.coefficient * men.term_mean) - sum(women.coefficient * women.term_mean)"
    explained_sql = "sum(if(men.is_unique, men.coefficient * (men.term_mean - women.term_mean), NULL))"
    return (
        stats_by_term.filter(F.expr("men.n") >= min_per_sex)
        .filter(F.expr("women.n") >= min_per_sex)
        .groupBy("sigla_uf")
        .agg(
            F.max("men.n").alias("n_masculino"),
            F.max("women.n").alias("n_feminino"),
            F.expr(raw_gap_sql).alias("raw_gap"),
            F.expr(explained_sql).alias("explained"),
        )
        .withColumn("unexplained", F.col("raw_gap") - F.col("explained"))
    )


def estimate_fixed_effects_wage_gap(links: DataFrame) -> DataFrame:
    """Estimate the male log wage premium with occupation, industry, state and year fixed effects."""
    control_cols = ["cbo_2002", "cnae_2_subclasse", "sigla_uf", "ano"]
    cells = materialize(
        filter_paid_links(links)
        .filter(all_not_null(*control_cols))
        .groupBy("sexo", *control_cols)
        .agg(F.count("*").alias("n"), F.sum(F.ln(WAGE_COL)).alias("total"))
    )
    effects = factor_effects(cells, "sexo", control_cols)
    beta = adjusted_gap_pct = None
    if codes.MALE in effects and codes.FEMALE in effects:
        beta = effects[codes.MALE] - effects[codes.FEMALE]
        adjusted_gap_pct = math.expm1(beta) * 100
    male_mean, female_mean = (
        ratio(F.sum(sex_filter("total")), F.sum(sex_filter("n")))
        for sex_filter in (of_men, of_women)
    )
    return cells.agg(
        sum_or_zero("n").alias("n"),
        (male_mean - female_mean).alias("raw_beta"),
        F.lit(beta).cast("double").alias("beta"),
        F.lit(adjusted_gap_pct).cast("double").alias("adjusted_gap_pct"),
    )


def cluster_occupations(
    links: DataFrame, num_clusters: int = 6, min_links: int = 10
) -> DataFrame:
    """Cluster occupations by female share, mean log wage and mean education."""
    features = {
        "female_share": ratio(F.count(of_women("sexo")), F.count("*")),
        "mean_log_wage": F.avg(F.ln(WAGE_COL)),
        "mean_education": F.avg(EDUCATION_CODE_COL),
    }
    occupations = (
        filter_paid_links(links)
        .filter(_has_education_level())
        .filter(all_not_null("cbo_2002"))
        .groupBy("cbo_2002")
        .agg(
            F.count("*").alias("n"),
            *[expr.alias(name) for name, expr in features.items()],
        )
        .filter(F.col("n") >= min_links)
        .drop("n")
    )
    materialized_df = materialize(occupations.sortWithinPartitions("cbo_2002"))
    return with_clusters(materialized_df, list(features), num_clusters)


def _has_education_level() -> Column:
    return F.col(EDUCATION_CODE_COL).between(
        min(codes.LINK_EDUCATION), max(codes.LINK_EDUCATION)
    )


def _prepare_model_inputs(links: DataFrame) -> DataFrame:
    """Keep paid links with a known age band, education and industry; add `education` and `sector`."""
    return (
        filter_paid_links(links)
        .filter(_has_education_level())
        .filter(all_not_null("faixa_etaria_calculada", "cnae_2_subclasse"))
        .withColumns(
            {
                "education": education_level(EDUCATION_CODE_COL),
                "sector": sector("cnae_2_subclasse"),
            }
        )
    )
