"""Labour and revenue report tests on small inputs: nulls, ties, zero divisors, missing months."""

import math
from datetime import date

from laborfisc.labour import jobs as labour
from laborfisc.quality import jobs as quality
from laborfisc.revenue import jobs as revenue
from tests.compare import assert_rows, rows
from tests.samples import (
    DIRECTORY,
    cube_file,
    earnings_file,
    link,
    movement,
    tax_return,
)

MAN, WOMAN = "Masculino", "Feminino"

LINKS = [link(3000), link(None), link(2000, sexo=2), link(9, idade=None)]
MOVEMENTS = [
    movement(1000, mes=3),
    movement(0, mes=4),
    movement(7, balance=-1, mes=4),
    movement(5, balance=None, mes=12, sigla_uf="EX", cbo_2002="10105"),
]


def test_labour_consolidated_includes_groups_from_either_source(spark, sources):
    assert_rows(
        labour.labour_consolidated(spark, sources(links=LINKS, movements=MOVEMENTS)),
        [
            ("PR", 2020, MAN, "30-39", "0", 2, 3000, 50, 1, 500),
            ("PR", 2020, WOMAN, "30-39", "0", 1, 2000, 50, 0, None),
            ("EX", 2020, MAN, "30-39", "Desconhecido", 0, None, None, 0, None),
        ],
    )


def test_quarterly_panel_repeats_annual_stock_and_splits_flows_by_quarter(
    spark, sources
):
    counts = [("8202", "8"), ("8204", "2")]
    cells = [
        (state, "202002", "4", *count) for state in ("41", "42") for count in counts
    ]
    survey = cube_file(1, "pnad_4093", "uf quarter sex variable", *cells)
    source_dir = sources(
        links=LINKS, movements=MOVEMENTS, cube_files=[survey], state_directory=DIRECTORY
    )
    panel_df = labour.labour_quarterly_panel(spark, source_dir)
    assert_rows(
        panel_df.drop("uf_nome", "ano", "faixa_etaria", "cbo_grupamento"),
        [
            ("PR", 41, 1, MAN, 3000, 2, None, 50, 1, 1000),
            ("PR", 41, 2, MAN, 3000, 2, 25, 50, 0, 0),
            *[
                ("PR", 41, quarter, MAN, 3000, 2, None, 50, 0, None)
                for quarter in (3, 4)
            ],
            *[
                ("PR", 41, quarter, WOMAN, 2000, 1, None, 50, 0, None)
                for quarter in (1, 2, 3, 4)
            ],
            ("EX", None, 4, MAN, None, 0, None, None, 0, None),
        ],
    )


def test_town_profile_includes_towns_from_any_of_three_sources(spark, sources):
    earnings = [("1", "4", value) for value in ("10", "30", "X")]
    earnings += [("1", "5", "20"), ("2", "5", "-")]
    town_fields = {"ano": 2022, "id_municipio": "1"}
    cells = [("2022", "8402", *cell) for cell in earnings]
    source_dir = sources(
        links=[link(900, **town_fields), link(0, sexo=2, **town_fields), link()],
        movements=[
            movement(ano=2022, balance=-1, id_municipio=town)
            for town in ("3", "3", None)
        ],
        cube_files=[cube_file(1, "censo_10268", "year variable town sex", *cells)],
    )
    assert_rows(
        labour.town_labour_profile(spark, source_dir),
        [
            ("1", MAN, 1, 900, 0, 30, None, 50),
            ("1", WOMAN, 1, 0, 0, 20, None, 50),
            ("3", MAN, 0, None, -2, None, None, None),
        ],
    )


def test_sector_turnover_uses_prior_year_stock(spark, sources):
    links = [link(ano=2019, sigla_uf=None)] * 4 + [
        link(ano=2021),
        link(ano=2019, sexo=2),
    ]
    movements = [
        movement(),
        movement(),
        movement(balance=-1),
        movement(balance=0, ano=2021),
    ]
    source_dir = sources(
        links=links, movements=[*movements, movement(cnae_2_subclasse="")]
    )
    assert_rows(
        labour.sector_turnover(spark, source_dir),
        [
            (2020, "Agropecuária", MAN, 2, 1, 4, 37.5),
            (2021, "Agropecuária", MAN, 0, 0, 0, None),
        ],
    )


def test_hiring_wage_baseline_includes_both_sexes_in_same_town_and_occupation(
    spark, sources
):
    links = [link(1000, ano=2019), link(3000, ano=2019, sexo=9), link(0, ano=2019)]
    links.append(link(5, ano=2019, cbo_2002=""))
    hires = [movement(1000), movement(4000), movement(0), movement(1, cbo_2002="")]
    source_dir = sources(
        links=links, movements=[*hires, movement(1, sexo=3, id_municipio="2")]
    )
    assert_rows(
        labour.hiring_wage_against_stock(spark, source_dir),
        [(2020, "PR", MAN, 3, 2, 1.25), (2020, "PR", WOMAN, 1, 0, None)],
    )


def test_occupational_segregation_computes_dissimilarity_index(spark, sources):
    men = [link(None, cbo_2002=code) for code in ("a", "a", "a", "b", "")]
    women = [link(sexo=2, cbo_2002=code) for code in "bc"]
    result = labour.occupational_segregation(
        spark, sources(links=[*men, *women, link(ano=2021)])
    )
    assert_rows(result, [("PR", 2020, 4, 2, 3, 0.75), ("PR", 2021, 1, 0, 1, None)])


def test_occupation_ranking_orders_by_rounded_wage_gap(spark, sources):
    wages = {"a": 1500, "b": 1500.04, "c": 500}
    links = [link(wage, cbo_2002=code) for code, wage in wages.items()] * 2
    links += [link(1000, sexo=2, cbo_2002=code) for code in "abcd"] * 2
    links += [link(9000, cbo_2002="d"), link(0, cbo_2002="d")]
    assert_rows(
        labour.occupation_gap_ranking(spark, sources(links=links), min_per_sex=2),
        [(2020, 1, "a", 2, 2, 50), (2020, 2, "b", 2, 2, 50), (2020, 3, "c", 2, 2, -50)],
    )


def test_period_coverage_lists_exactly_the_expected_periods(spark, sources):
    source_dir = sources(
        state_directory=DIRECTORY[:2],
        links=[link(vinculo_ativo_3112="0"), link(ano=2019)],
        movements=[movement(mes=2), movement(mes=2), movement(sigla_uf="pr")],
        revenue_wide=[tax_return(2016, 12, "PR")],
        cube_files=[earnings_file(1, ("41", "202504", "8101", "0", "..."))],
    )
    coverage = rows(quality.period_coverage(spark, source_dir))
    assert len(coverage) == 72 + 6 + 108 + 24
    assert [row[:4] for row in coverage if not row[4]] == [
        ("links", "PR", 2020, 1),
        ("movements", "PR", 202002, 2),
        ("revenue", "PR", 201612, 1),
        ("survey", "PR", 202504, 1),
    ]


def test_per_capita_revenue_breaks_ties_and_sorts_nulls_last(spark, sources):
    amounts = [(2023, "SP", 30), (2023, "SP", 10), (2023, "RJ", 20), (2022, "RJ", 20)]
    amounts += [(2023, "AC", 9), (2023, "PR", None), (2024, None, 99)]
    population_rows = [
        (2023, "SP", 4),
        (2023, "RJ", 2),
        (2022, "RJ", 2),
        (2023, "AC", 0),
    ]
    source_dir = sources(
        revenue_wide=[
            tax_return(year, 1, state, irpf=amount) for year, state, amount in amounts
        ],
        population=[
            dict(zip(("ano", "sigla_uf", "populacao"), row)) for row in population_rows
        ],
    )
    latest = [
        ("RJ", 2023, 20, 2, 10),
        ("SP", 2023, 40, 4, 10),
        ("AC", 2023, 9, 0, None),
    ]
    latest.append(("PR", 2023, 0, None, None))
    for job, expected in [
        (revenue.per_capita_latest, latest),
        (revenue.kpi_per_capita, [("RJ", 2022, 20, 2, 10), *latest]),
    ]:
        assert_rows(
            job(spark, source_dir),
            [(rank, *row) for rank, row in enumerate(expected, 1)],
        )


def test_region_subtotals_distinguish_null_region_from_subtotal(spark, sources):
    amounts = {"PR": 10, "EX": -3, None: None}
    returns = [
        tax_return(2020, 1, state, irpf=amount) for state, amount in amounts.items()
    ]
    assert_rows(
        revenue.region_subtotals(
            spark, sources(revenue_wide=returns, state_directory=DIRECTORY)
        ),
        [
            ("state", 2020, "Sul", "PR", 10),
            ("state", 2020, None, "EX", -3),
            ("state", 2020, None, None, 0),
            ("region", 2020, "Sul", None, 10),
            ("region", 2020, None, None, -3),
            ("year", 2020, None, None, 7),
            ("all", None, None, None, 7),
        ],
    )


def test_revenue_joins_location_version_valid_on_first_day_of_month(spark, sources):
    snapshot = {
        "data_snapshot": date(2020, 2, 2),
        "sigla": "PR",
        "nome": "Novo",
        "regiao": None,
    }
    returns = [tax_return(2020, month, "PR", irpf=10**month) for month in (1, 2, 3)]
    returns.append(tax_return(2020, 1, "EX", irpf=1))
    snapshots = [snapshot, snapshot]
    source_dir = sources(
        revenue_wide=returns, state_directory=DIRECTORY, state_snapshots=snapshots
    )
    assert_rows(
        revenue.revenue_by_location_version(spark, source_dir).drop("ano"),
        [
            ("PR", "Paraná", "Sul", 110),
            ("PR", "Novo", None, 1000),
            ("EX", None, None, 1),
        ],
    )


def test_payroll_annualizes_non_null_wages(spark, sources):
    returns = [
        tax_return(2020, 1, state, irpf=30, cofins=20)
        for state in ("PR", "PR", "SC", "SP")
    ]
    source_dir = sources(
        revenue_wide=returns, links=[link(100), link(None), link(None, sigla_uf="SC")]
    )
    assert_rows(
        revenue.revenue_against_payroll(spark, source_dir),
        [("PR", 2020, 100, 60, 2, 1200, 50, 5), ("SC", 2020, 50, 30, 1, 0, 50, None)],
    )


def test_tax_volatility_ignores_months_without_amounts(spark, sources):
    returns = [
        tax_return(2020, 1, "SP", irpf=4, cofins=5, cide_combustiveis=1),
        tax_return(2020, 1, "SP", irpf=6),
        tax_return(2020, 1, None, irpf=30, cofins=-5),
        tax_return(2020, 2, "SP"),
    ]
    assert_rows(
        revenue.tax_volatility(spark, sources(revenue_wide=returns), count=3),
        [
            (1, "IRPF", 2, math.sqrt(200) / 20),
            (2, "CIDE COMBUSTIVEIS", 1, None),
            (3, "COFINS", 2, None),
        ],
    )


def test_seasonal_index_requires_thirteen_consecutive_months(spark, sources):
    periods = [(2020, month) for month in range(1, 13)] + [(2021, 1), (2021, 3)]
    amounts = {(2020, 7): 24, (2021, 1): 36}
    returns = [
        tax_return(*period, None, irpf=amounts.get(period, 12)) for period in periods
    ]
    result = revenue.tax_seasonal_index(spark, sources(revenue_wide=returns))
    assert_rows(result, [("IRPF", 7, 1, 24 / 14)])


def test_forecast_backtest_scores_only_months_with_actuals(spark, sources):
    history = [(2020 + n, month, 100 * n) for n in (1, 2) for month in range(1, 13)]
    actuals = [*history, (2023, 1, 500), (2023, 2, 300)]
    returns = [
        tax_return(year, month, "SP", irpf=amount) for year, month, amount in actuals
    ]
    result = revenue.forecast_backtest(spark, sources(revenue_wide=returns))
    assert_rows(result, [("irpf", 2, 25, 50)])


def test_year_to_date_carries_forward_over_missing_months(spark, sources):
    amounts = [
        (2016, 2, "SP", 10),
        (2016, 12, "SP", 5),
        (2017, 2, "SP", 25),
        (2018, 1, None, 9),
    ]
    returns = [tax_return(*key, irpf=amount) for *key, amount in amounts]
    result = revenue.revenue_year_to_date(spark, sources(revenue_wide=returns))
    assert_rows(
        [row[2:] for row in rows(result) if row[1] == "irpf"],
        [
            (2016, 1, 0, 0, None, None, None),
            (2016, 2, 10, 10, None, None, None),
            *[(2016, month, 0, 10, None, None, None) for month in range(3, 12)],
            (2016, 12, 5, 15, None, None, 15),
            (2017, 1, 0, 0, 0, None, 15),
            (2017, 2, 25, 25, 10, 150, 30),
        ],
    )


def test_return_audit_expects_every_month_up_to_latest_across_offices(spark, sources):
    original = tax_return(2020, 10, "SP", irpf=10, cofins=-3)
    supplementary = original | {"imposto_exportacao": original["irpf"]}
    other_office = tax_return(2021, 4, None) | {"id_unidade": 2}
    returns = [
        original,
        original,
        original,
        supplementary,
        tax_return(2021, 2, "SP"),
        other_office,
    ]
    source_dir = sources(
        revenue_wide=[*returns, other_office, tax_return(2015, 1, "SP")]
    )
    assert_rows(
        quality.revenue_return_audit(spark, source_dir),
        [(1, 5, 202010, 202102, 5, 3, 2, 1, 14), (2, 2, 202104, 202104, 0, 0, 1, 0, 0)],
    )
