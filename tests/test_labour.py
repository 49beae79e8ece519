"""Test labour-market tables against hand-computed results, and the stages that write them."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from laborfisc.errors import IntegrityError, MissingInputError
from laborfisc.labour import gold, inputs, jobs, late, layers, silver
from laborfisc.labour.collect import Scope
from laborfisc.plain_sql import load_sql
from laborfisc.plans.labour_run import (
    STAGES,
    export_gold_bundle,
    gold_from_stored_silver,
    labour_full_run,
)
from laborfisc.sources.files import Files
from laborfisc.sources.formats import REPORT_CSV
from tests.compare import assert_matches_sql, assert_rows, file_mtimes, rows, table
from tests.samples import earnings_file, link, movement, write_sources

LINKS = [
    link(3000, idade=17),
    link(5000, idade=18),
    link(3200, sexo=2, idade=60),
    link(6000, 10, sexo=2, idade=0, cbo_2002="623110", cnae_2_subclasse="6201501"),
    link(5400, 11, idade=121, cbo_2002="623110", cnae_2_subclasse="6201501"),
    link(2000, 12, cbo_2002="715210", cnae_2_subclasse="4120400"),
    link(9999, sexo=9),
    link(None, sexo=2, idade=25),
]
EARNINGS = earnings_file(
    1,
    ("41", "202001", "8101", "4", "4529"),
    ("41", "202001", "8101", "5", "3500,5"),
    ("41", "202002", "8101", "4", "4000"),
    ("41", "202002", "8103", "4", "2"),
    ("41", "202002", "8101", "5", "..."),
)


def test_gap_by_sector(spark, sources):
    assert_rows(
        jobs.wage_gap_by_sector(spark, sources(links=LINKS)).drop("sigla_uf", "ano"),
        [
            ("Agropecuária", "Feminino", 1, 3200, 3, 33.33, 25),
            ("Agropecuária", "Masculino", 2, 4000, 3, 66.67, 25),
            ("Construção", "Masculino", 1, 2000, 1, 100, None),
            ("TIC", "Feminino", 1, 6000, 2, 50, -10),
            ("TIC", "Masculino", 1, 5400, 2, 50, -10),
        ],
    )


def test_gap_by_education_is_sorted_by_level_and_does_not_require_cube(spark, sources):
    gaps = jobs.wage_gap_by_education(spark, sources(links=LINKS))
    assert gaps.select(
        "escolaridade", "gap_pct", "participacao_feminina_pct"
    ).collect() == [
        ("Médio completo", 25, None),
        ("Pós-graduação", -10, None),
        (None, None, None),
    ]


def test_job_flow_excludes_unknown_sex_and_age(spark, sources):
    movements = [
        movement(1500, idade=20),
        movement(2500, idade=24),
        movement(9000, -1, idade=18),
        movement(1800, -1, sexo=3, idade=25),
        movement(sexo=2, idade=25),
        movement(sexo=3, idade=0),
    ]
    assert_rows(
        jobs.job_flow_balance(spark, sources(movements=movements)).drop(
            "ano", "mes", "sigla_uf"
        ),
        [("Masculino", "18-24", 2, 1, 1, 2000), ("Feminino", "25-29", 0, 1, -1, None)],
    )


@pytest.mark.parametrize("variable, second_quarter", [(None, 2001), ("8101", 4000)])
def test_gap_by_state_averages_variables_unless_one_is_selected(
    spark, sources, variable, second_quarter
):
    gaps = jobs.wage_gap_by_state(
        spark, sources(cube_files=[EARNINGS]), variable=variable
    )
    assert_rows(
        gaps.drop("uf_cod", "uf_nome"),
        [(202001, 3500.5, 4529, 29.38), (202002, None, second_quarter, None)],
    )


def test_missing_sex_is_logged_or_raises_in_strict_mode(spark, sources, lake, caplog):
    source = sources(cube_files=[EARNINGS])
    with pytest.raises(IntegrityError, match="Feminino"):
        jobs.wage_gap_by_state(spark, source, lake.root, variable="8103", strict=True)
    assert not lake.gold("wage_gap_by_state").exists()
    assert (
        jobs.wage_gap_by_state(spark, source, lake.root, variable="8103").count() == 1
    )
    assert "No earnings for Feminino" in caplog.text


def test_links_without_age_column_have_no_age_band(spark):
    links = table(
        spark, "sexo int, cbo_2002 string, cnae_2_subclasse string", [(2, "", "01")]
    )
    assert_rows(silver.normalize_links(links), [("Feminino", None, "01", None)])


def test_stock_rolls_forward_after_last_published_year(spark, sources):
    movements = [
        movement(ano=2020),
        movement(ano=2021),
        *[movement(balance=-1, ano=2023)] * 4,
    ]
    source = sources(
        links=[link(), link()], movements=movements + [movement(sigla_uf="SP")]
    )
    assert_rows(
        jobs.stock_flow_extension(spark, source, range(2019, 2024)).drop(
            "sigla_uf", "sexo"
        ),
        [
            (2019, 0, "observed"),
            (2020, 2, "observed"),
            (2021, 3, "extended"),
            (2022, 3, "extended"),
            (2023, -1, "extended"),
        ],
    )


class TestLateDeclarations:
    @pytest.fixture
    def movements(self, spark, sources):
        records = [movement(1000), movement(2000), movement(6000), movement(500, mes=2)]
        return inputs.movements(spark, sources(movements=records))

    @pytest.fixture
    def flows(self, lake, movements):
        flow_table = lake.table("flows")
        late.initialize_flow_table(
            flow_table, movements.filter("salario_mensal IN (1000, 2000)")
        )
        return flow_table

    @staticmethod
    def summary(flows):
        restated = late.build_restatement(flows.read())
        return rows(
            restated.select("mes", "salario_medio_admissao", "n_late", "action")
        )

    def test_batch_merge_is_idempotent(self, flows, movements):
        for wage in (6000, 500, 6000):
            late.merge_late_movements(
                flows, movements.filter(F.col("salario_mensal") == wage), str(wage)
            )
        assert self.summary(flows) == [(1, 3000, 1, "updated"), (2, 500, 1, "inserted")]

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
        self, flows, movements
    ):
        with pytest.raises(PySparkException, match="stopped"):
            late.merge_late_movements(
                flows, movements.filter("assert_true(mes = 1, 'stopped') IS NULL"), "b"
            )
        assert self.summary(flows) == [(1, 1500, 0, "unchanged")]
        late.merge_late_movements(flows, movements.filter("mes = 2"), "b")
        assert self.summary(flows) == [
            (1, 1500, 0, "unchanged"),
            (2, 500, 1, "inserted"),
        ]

    def test_rerun_or_failed_run_preserves_merged_batches(
        self, spark, sources, lake, tmp_path, monkeypatch
    ):
        late_movement = movement(indicador_fora_prazo=1)
        first_source = sources(movements=[movement(), late_movement])
        second_source = write_sources(tmp_path / "second", movements=[late_movement])

        def run_merge(source: str, batch_id: str, **options) -> list[tuple]:
            flows = jobs.merge_late_declarations(
                spark, source, lake.root, batch_id, **options
            )
            return rows(flows.select("admissoes", "n_late", "action"))

        assert run_merge(first_source, "a") == [(2, 1, "updated")]
        assert (
            run_merge(second_source, "b")
            == run_merge(first_source, "a")
            == [(3, 2, "updated")]
        )
        for rebuild in (False, True):
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="stopped"
            ):
                patch.setattr(
                    Files, "create_text", Mock(side_effect=OSError("stopped"))
                )
                run_merge(first_source, "c", rebuild=rebuild)
        assert run_merge(second_source, "b") == [(3, 2, "updated")]
        assert run_merge(first_source, "a", rebuild=True) == [(2, 1, "updated")]


class TestGoldFromSilver:
    @pytest.mark.parametrize("name, silver_name", layers.GOLD_TO_SILVER.items())
    def test_gold_job_requires_only_its_silver_table(
        self, spark, sources, lake, name, silver_name
    ):
        source = sources(links=LINKS, movements=[movement()], cube_files=[EARNINGS])
        getattr(jobs, f"silver_{silver_name}")(spark, source, lake.root)
        assert_matches_sql(
            getattr(jobs, name)(spark, "absent", lake.root), load_sql(name), source
        )
        totals = gold_from_stored_silver(spark, "absent", lake.root, tables=[name])
        assert totals.agg(F.sum("n_rows")).first()[0] == lake.gold(name).read().count()
        assert [theme for theme in gold.THEMES if lake.gold(theme).exists()] == [name]

    def test_missing_silver_preserves_existing_gold_table(self, spark, sources, lake):
        before = rows(jobs.wage_gap_by_sector(spark, sources(links=LINKS), lake.root))
        with pytest.raises(MissingInputError, match="silver/links"):
            gold_from_stored_silver(
                spark, "absent", lake.root, tables=["wage_gap_by_sector"]
            )
        assert rows(lake.gold("wage_gap_by_sector").read()) == before


class TestExport:
    def test_bundle_matches_gold_tables(self, spark, awkward_dir, lake):
        manifest = rows(export_gold_bundle(spark, awkward_dir, lake.root))
        assert rows(gold.export_gold_tables(lake)) == manifest
        bundle = lake.bundle("export/labour_market", REPORT_CSV).read()
        for name, exported in zip(gold.THEMES, bundle.values(), strict=True):
            assert_matches_sql(exported, load_sql(name), awkward_dir)

    def test_summaries_from_stored_gold_match_reference_sql(
        self, spark, awkward_dir, lake
    ):
        export_gold_bundle(spark, awkward_dir, lake.root)
        summary_jobs = [
            jobs.largest_wage_gaps,
            jobs.wage_gap_trend,
            jobs.annual_job_balance,
            jobs.education_summary,
            jobs.sector_gap_ranking,
            jobs.share_gap_regression,
        ]
        for job in summary_jobs:
            assert_matches_sql(
                job(spark, "unused", lake.root), load_sql(job.__name__), awkward_dir
            )

    def test_missing_gold_table_is_skipped_and_logged(
        self, spark, sources, lake, caplog
    ):
        jobs.wage_gap_by_sector(spark, sources(links=LINKS), lake.root)
        assert_rows(gold.export_gold_tables(lake), [(3, "Gap Setor", 5)])
        assert "'Vagas Saldo' is not exported" in caplog.text
        (csv_path,) = Path(lake.root, "export").rglob("*.csv")
        assert "PR,2020,Agropecuária,Feminino" in csv_path.read_text(encoding="utf-8")


class TestFullRun:
    def test_stages_run_separately_and_rerun_does_not_rewrite_bronze(
        self, spark, small_dir, lake
    ):
        for stage in STAGES:
            inventory = labour_full_run(spark, small_dir, lake.root, stages=[stage])
        assert_matches_sql(inventory, load_sql("labour_full_run"), small_dir)

        bronze_mtimes = file_mtimes(f"{lake.root}/bronze")
        assert rows(labour_full_run(spark, small_dir, lake.root)) == rows(inventory)
        changed_files = (
            file_mtimes(f"{lake.root}/bronze").items() ^ bronze_mtimes.items()
        )
        assert not any("part" in path.name for path, _ in changed_files)

    @pytest.mark.parametrize("stage", STAGES[1:])
    def test_stage_requires_upstream_stage(self, spark, small_dir, lake, stage):
        with pytest.raises(MissingInputError):
            labour_full_run(spark, small_dir, lake.root, stages=[stage])

    def test_gold_builds_from_silver_loaded_from_csv(self, spark, small_dir, lake):
        links = jobs.silver_links_from_csv(spark, small_dir, lake.root)
        jobs.silver_movements_from_csv(spark, small_dir, lake.root)
        jobs.silver_survey(spark, small_dir, lake.root)
        labour_full_run(spark, small_dir, lake.root, stages=["analyse", "export"])
        complete = links.dropna(
            subset=["sigla_uf", "sexo", "cbo_2002", "valor_remuneracao_media"]
        )
        occupations = lake.gold("occupation_distribution").read()
        assert occupations.agg(F.sum("n_vinculos")).first()[0] == complete.count()

    def test_trial_run_does_not_overwrite_production_tables(self, spark, sources, lake):
        source = sources(
            links=[link()] * 3, movements=[], cube_files=[], cube_metadata=[]
        )
        jobs.silver_links(spark, source, lake.root)
        trial = labour_full_run(
            spark, source, lake.root, Scope(rows_per_year=1), STAGES[:2]
        )
        assert ("silver", "silver_links", 1) in rows(trial)
        assert lake.silver("links").read().count() == 3

    def test_gold_is_filtered_to_collection_scope(self, spark, sources, lake):
        links = [
            link(1, sigla_uf="SP", ano=2019),
            link(2, sigla_uf="SP"),
            link(3, ano=2019),
        ]
        source = sources(
            links=links, movements=[], cube_files=[EARNINGS], cube_metadata=[]
        )
        scope = Scope(states=["SP"], years=[2019], quarters=[202001])
        labour_full_run(spark, source, lake.root, scope)
        wages = lake.gold("occupation_distribution").read().select("salario_medio")
        assert_rows(wages, [(Decimal(1),)])
        assert_rows(lake.gold("wage_gap_by_state").read().select("gap_pct"), [(29.38,)])
