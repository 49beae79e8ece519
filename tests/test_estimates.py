"""Tests for models and approximations against row-level reference results or holdout data."""

import math

import numpy as np
import pandas as pd
import pytest

from laborfisc.labour import jobs
from laborfisc.plain_sql import load_sql
from laborfisc.quality.jobs import source_column_profile
from tests.compare import assert_rows, database, rows
from tests.samples import link


@pytest.fixture(params=["small_dir", "awkward_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def load_workers(
    source_dir: str, *required_cols: str, condition: str = "wage > 0"
) -> pd.DataFrame:
    """Load active links for men and women, adding the log wage `y` and a `male` indicator."""
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in ("sexo", *required_cols)
    )
    query = f"""
        SELECT * REPLACE (wage::DOUBLE AS wage), sexo = 'Masculino' AS male,
               CASE WHEN wage > 0 THEN ln(wage) END AS y
        FROM ({load_sql("labelled_links")}) WHERE {condition} AND {not_null_filter}
    """
    relation = database(source_dir).sql(query)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def solve(design_matrix: pd.DataFrame, target: pd.Series) -> pd.Series:
    coefficients = np.linalg.lstsq(design_matrix.astype(float), target, rcond=1e-10)[0]
    return pd.Series(coefficients, design_matrix.columns)


def test_reweighting_matches_row_level_raking(spark, source):
    margins = ["band", "escolaridade", "setor"]
    expected = []
    for year, workers in load_workers(source, *margins).groupby("ano"):
        men = workers[workers.male]
        women = workers[~workers.male]
        weight = pd.Series(1.0, women.index)
        for margin in margins * 20:
            target_total = women[margin].map(men[margin].value_counts()).fillna(0)
            current_total = weight.groupby(women[margin]).transform("sum")
            weight *= (target_total / current_total).where(current_total > 0, 0)
        wages = (
            men.wage.mean(),
            women.wage.mean(),
            np.average(women.wage, weights=weight),
        )
        expected.append(
            (year, *wages, *[(wages[0] / wage - 1) * 100 for wage in wages[1:]])
        )
    assert_rows(jobs.reweighted_wage_gap(spark, source), expected)


def test_reweighting_requires_common_support(spark, sources):
    links = [link(1500), link(1000, sexo=2, idade=70), link(ano=2021)]
    assert_rows(
        jobs.reweighted_wage_gap(spark, sources(links=links)),
        [(2020, 1500, 1000, None, 50, None)],
    )


def test_wage_equation_matches_dense_regression(spark, source):
    workers = load_workers(source, "band", "escolaridade", "setor")
    categories = workers[["escolaridade", "setor"]].set_axis(
        ["education", "sector"], axis=1
    )
    design_matrix = pd.get_dummies(categories, prefix_sep="=").assign(
        intercept=1,
        male=workers.male,
        age=workers.idade,
        age_squared=workers.idade**2 / 100,
        year=workers.ano - 2020,
    )
    coefficients = solve(
        design_matrix.drop(columns=["education=Médio completo", "sector=Comércio"]),
        workers.y,
    )
    expected = [
        (term, coefficient, len(workers)) for term, coefficient in coefficients.items()
    ]
    assert_rows(jobs.wage_equation(spark, source), expected)


def test_decomposition_matches_per_state_regression(spark, source):
    def build_design_matrix(workers: pd.DataFrame) -> pd.DataFrame:
        return workers[["idade", "education"]].assign(
            squared=workers.idade**2, intercept=1
        )

    expected = []
    for state, workers in load_workers(
        source, "sigla_uf", "band", "escolaridade"
    ).groupby("sigla_uf"):
        men = workers[workers.male]
        women = workers[~workers.male]
        if min(len(men), len(women)) >= 30:
            raw_gap = men.y.mean() - women.y.mean()
            explained = (
                build_design_matrix(men).mean() - build_design_matrix(women).mean()
            ) @ solve(build_design_matrix(men), men.y)
            expected.append(
                (state, len(men), len(women), raw_gap, explained, raw_gap - explained)
            )
    assert expected
    assert_rows(jobs.wage_gap_decomposition(spark, source), expected)


def test_decomposition_components_are_null_for_rank_deficient_design(spark, sources):
    men = [link(2000, 1 + i % 11, idade=20 + i % 2) for i in range(30)]
    result_df = jobs.wage_gap_decomposition(
        spark, sources(links=men + [link(1000, sexo=2)] * 30)
    )
    assert_rows(result_df, [("PR", 30, 30, math.log(2), None, None)])


def test_fixed_effects_match_dense_regression(spark, source):
    factors = ["cbo_2002", "cnae_2_subclasse", "sigla_uf", "ano"]
    workers = load_workers(source, *factors)
    design_matrix = pd.get_dummies(workers[factors].astype(str)).assign(
        male=workers.male
    )
    beta = solve(design_matrix, workers.y).male
    raw_gap = workers.y[workers.male].mean() - workers.y[~workers.male].mean()
    expected = [(len(workers), raw_gap, beta, math.expm1(beta) * 100)]
    assert_rows(jobs.fixed_effects_wage_gap(spark, source), expected, tolerance=1e-8)


def test_fixed_effects_require_both_sexes(spark, sources):
    result_df = jobs.fixed_effects_wage_gap(spark, sources(links=[link()]))
    assert_rows(result_df, [(1, None, None, None)])


def test_fixed_effects_stay_finite_when_sex_is_collinear_with_occupation(
    spark, sources
):
    links = [link(2000), link(3000), link(1000, sexo=2, cbo_2002="2")]
    assert (
        abs(jobs.fixed_effects_wage_gap(spark, sources(links=links)).first().beta) < 1
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_imputation_rmse_beats_mean_baseline_on_holdout_year(spark, request, folder):
    predictions = jobs.impute_missing_wages(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    holdout = predictions[predictions.role == "holdout"]
    log_wage = np.log(holdout.valor_remuneracao_media.astype(float))
    rmse = np.sqrt(np.mean((np.log(holdout.predicted_wage) - log_wage) ** 2))
    assert len(holdout) >= 200
    assert rmse <= 0.8 * log_wage.std(ddof=0)


def test_imputation_covers_edge_cases_and_is_consistent_for_duplicates(
    spark, awkward_dir
):
    expected = database(awkward_dir).sql("""
        SELECT if(valor_remuneracao_media > 0, 'holdout', 'imputed') AS role, ano, sigla_uf, sexo,
               idade, cbo_2002, cnae_2_subclasse, grau_instrucao_apos_2005, valor_remuneracao_media
        FROM links WHERE vinculo_ativo_3112 = '1' AND (role = 'imputed' OR ano = 2023)
    """)
    predictions = rows(jobs.impute_missing_wages(spark, awkward_dir))
    assert_rows([row[:-1] for row in predictions], expected.fetchall())
    assert all(0 < row[-1] < math.inf for row in predictions)
    assert len(set(predictions)) == len({row[:-1] for row in predictions})


@pytest.mark.parametrize(
    "earlier, estimate", [([], None), ([link(2000, ano=2019)], 2000)]
)
def test_imputation_trains_only_on_earlier_years(spark, sources, earlier, estimate):
    source_dir = sources(links=[*earlier, link(None, ano=2019), link(9000)])
    predictions_df = jobs.impute_missing_wages(spark, source_dir).select(
        "role", "predicted_wage"
    )
    assert_rows(predictions_df, [("holdout", estimate), ("imputed", estimate)])


def test_occupation_clusters_converge_with_low_inertia(spark, medium_dir):
    workers = load_workers(medium_dir, "cbo_2002", "escolaridade").assign(
        female=lambda df: ~df.male
    )
    groups = workers.groupby("cbo_2002")[["female", "y", "education"]]
    features = groups.mean()[groups.size() >= 10]
    result = rows(jobs.occupation_clusters(spark, medium_dir))
    assert_rows([row[:-1] for row in result], features.itertuples())

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = np.array([row[-1] for row in result])
    assert set(labels) == set(range(1, 7))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 7)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == labels) >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels - 1].sum()
        <= 0.3 * (points**2).sum()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_percentiles_are_observed_wages_within_rank_tolerance(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    workers = load_workers(source_dir, "sigla_uf", condition="wage IS NOT NULL")
    wages_by_group = workers.groupby(["sigla_uf", "ano", "sexo"]).wage.apply(sorted)
    result = rows(jobs.wage_percentiles(spark, source_dir))
    assert len(result) == len(wages_by_group)
    for *key, n, p10, p50, p90 in result:
        wages = wages_by_group[tuple(key)]
        assert n == len(wages) and p10 <= p50 <= p90
        for quantile, wage in [(0.1, p10), (0.5, p50), (0.9, p90)]:
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            assert (
                float(wage)
                in wages[min_rank - 1 : math.ceil((quantile + 0.005) * n) + 1]
            )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_column_profile_has_exact_null_and_approximate_distinct_counts(
    spark, request, folder
):
    source_dir = request.getfixturevalue(folder)
    connection = database(source_dir)
    profile = rows(source_column_profile(spark, source_dir))
    assert len(profile) == 13 + 25 + 14
    for table_name, column, n_rows, n_nulls, n_distinct in profile:
        query = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table_name}"
        ((exact_rows, exact_non_nulls, exact_distinct),) = connection.sql(
            query
        ).fetchall()
        assert (n_rows, n_nulls) == (exact_rows, exact_rows - exact_non_nulls)
        assert abs(n_distinct - exact_distinct) <= 0.05 * exact_distinct
