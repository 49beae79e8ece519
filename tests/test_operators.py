"""Test the generic operators against brute-force reference results."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.labour.equity import wage_position_in_occupation
from laborfisc.operators.clustering import with_clusters
from laborfisc.operators.copies import distinct_row_keys
from laborfisc.operators.distribution import quantile_classes, with_ranks
from laborfisc.operators.fixed_effects import factor_effects
from laborfisc.operators.joins import is_small, join_null_safe, materialize_for_join
from laborfisc.operators.merge import add_totals, upsert
from laborfisc.operators.ranking import top_n
from laborfisc.operators.regression import fit_line, least_squares
from laborfisc.operators.stacking import union_by_name
from laborfisc.sources.scratch import materialize
from tests.compare import assert_rows, physical_plan, rows, table

# AQE skew join thresholds, scaled down to the size of the test data.
WITHOUT_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


@pytest.fixture(scope="module")
def values() -> list[tuple[str, Decimal]]:
    """Return groups of one, two and many values, with ties, negatives and a very wide range."""
    rng = random.Random(1)
    cents = (
        [104500] * 150
        + [rng.randrange(-500, 300000) for _ in range(300)]
        + [10**15, 0, 1]
    )
    samples = [(rng.choice("aab"), Decimal(amount) / 100) for amount in cents]
    return samples + [("one", Decimal(5)), ("two", Decimal(1)), ("two", Decimal(9000))]


def values_in_group(values, group):
    return [value for name, value in values if name == group]


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "salted"])
def test_ranks_and_medians_are_exact(spark, values, monkeypatch, small):
    monkeypatch.setattr("laborfisc.operators.joins.is_small", lambda *_: small)
    expected = []
    for group, value in values:
        peers = values_in_group(values, group)
        n_below = sum(peer < value for peer in peers)
        expected.append(
            (group, value, len(peers), n_below, float(statistics.median(peers)))
        )
    records = table(spark, "g string, v decimal(18,2)", values)
    assert_rows(with_ranks(records, ["g"], "v"), expected)


def test_hot_occupation_and_wage_key_is_split_across_tasks(
    spark, configured, monkeypatch
):
    links = spark.range(0, 90000, 1, 30).selectExpr(
        "2020 AS ano",
        "'SP' AS sigla_uf",
        "'Feminino' AS sexo",
        "if(id % 3 = 0, 'hot', string(id % 50)) AS cbo_2002",
        "decimal(if(id % 3 = 0, 1045, 1 + id % 77)) AS valor_remuneracao_media",
    )
    monkeypatch.setattr("laborfisc.operators.joins.is_small", lambda *_: False)
    with configured(WITHOUT_BROADCAST | {"spark.sql.adaptive.enabled": False}):
        hot_count = F.count_if(F.col("cbo_2002") == "hot")
        per_task = rows(
            wage_position_in_occupation(links)
            .groupBy(F.spark_partition_id())
            .agg(hot_count)
        )
    assert sum(count for _, count in per_task) == 30000
    assert max(count for _, count in per_task) <= 10000


@pytest.mark.parametrize("classes", [2, 10, 100])
def test_quantile_classes_are_exact(spark, values, classes):
    buckets = defaultdict(list)
    for group, value in values:
        peers = values_in_group(values, group)
        n_below = sum(peer < value for peer in peers)
        buckets[group, 1 + classes * n_below // len(peers)].append(value)
    expected = [
        (
            *key,
            len(bucket),
            min(bucket),
            max(bucket),
            sum(value > 1045 for value in bucket),
        )
        for key, bucket in buckets.items()
    ]
    records = table(spark, "g string, v decimal(18,2)", values)
    counts = {"high": F.expr("v > 1045")}
    assert_rows(quantile_classes(records, ["g"], "v", classes, counts), expected)


@pytest.mark.parametrize(
    "points, line",
    [
        ([(1, 3), (2, 5), (3, 7), (9, None)], (3, 2, 1, 1)),
        ([(0, 0), (1, 1), (2, 0)], (3, 0, 1 / 3, 0)),
        ([(1, 0.1), (2, 0.1), (3, 0.1)], (3, 0, 0.1, 1)),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], (3, None, None, None)),
        ([], (0, None, None, None)),
    ],
)
def test_fit_line(spark, points, line):
    assert_rows(fit_line(table(spark, "x double, y double", points), "x", "y"), [line])


def test_least_squares_finds_optimum_with_collinear_terms(spark):
    points = table(spark, "x int, y double", [(1, 5), (2, 7), (3, 9)])
    terms = {"x": F.col("x"), "twice": F.col("x") * 2, "never": F.lit(0)}
    fit = {row.term: row for row in least_squares(points, F.col("y"), terms).collect()}
    assert not fit["x"].is_unique
    assert fit["intercept"].coefficient == pytest.approx(3)
    assert fit["x"].coefficient + 2 * fit["twice"].coefficient == pytest.approx(2)


def test_fixed_effects_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(2)
    job = rng.integers(0, 6, 200)
    records = pd.DataFrame({"job": job, "trade": (job + rng.integers(0, 2, 200)) % 4})
    records["sex"] = np.where(rng.random(200) < 0.2 + job / 10, "m", "f")
    y = job * 0.3 + (records.sex == "m") * 0.2 + rng.normal(8, 0.3, 200)
    dummies = pd.get_dummies(records.astype(str), dtype=float)
    expected = pd.Series(np.linalg.lstsq(dummies, y, rcond=None)[0], dummies.columns)

    grouped = y.groupby([records.job, records.trade, records.sex]).agg(
        n="size", total="sum"
    )
    cells = spark.createDataFrame(grouped.reset_index())
    effects = factor_effects(cells, "sex", ["job", "trade"])
    assert effects["m"] - effects["f"] == pytest.approx(
        expected.sex_m - expected.sex_f, abs=1e-8
    )
    with pytest.raises(JobError, match="did not converge"):
        factor_effects(cells, "sex", ["job", "trade"], max_iterations=2)


def test_fixed_effects_recover_known_gap_with_high_cardinality_factors(spark):
    rng = np.random.default_rng(3)
    job = rng.integers(0, 6000, 200_000)
    trade = rng.integers(0, 5000, 200_000)
    is_male = rng.random(len(job)) < 0.2 + job / 10_000
    wage = job / 3000 + np.sin(trade) + 0.2 * is_male
    records = {
        "job": job,
        "trade": trade,
        "sex": np.where(is_male, "m", "f"),
        "total": wage,
    }
    cells = spark.createDataFrame(pa.table(records)).withColumn("n", F.lit(1))
    effects = factor_effects(cells, "sex", ["job", "trade"])
    assert effects["m"] - effects["f"] == pytest.approx(0.2, abs=1e-8)


def test_clustering_raises_on_non_convergence(spark):
    points = spark.range(300).selectExpr("sqrt(id) AS x")
    with pytest.raises(JobError, match="did not settle"):
        with_clusters(points, ["x"], 6, max_iterations=2)


@pytest.mark.parametrize("distinct", [1, 3, 6, 7])
def test_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    points = [(float(min(i, distinct - 1)) ** 3, 0.1) for i in range(40)]
    clustered = with_clusters(
        table(spark, "x double, flat double", points), ["x", "flat"], 6
    )
    assert {cluster for *_, cluster in rows(clustered)} == set(
        range(1, min(distinct, 6) + 1)
    )


def test_upsert_handles_null_keys_and_values(spark):
    target = table(spark, "k string, v int", [("a", 1), ("b", 2), (None, 3)])
    updates = table(spark, "k string, v int", [("b", None), (None, 30), ("c", 4)])
    assert_rows(
        upsert(target, updates, ["k"]), [("a", 1), ("b", None), ("c", 4), (None, 30)]
    )
    assert_rows(
        add_totals(target, updates, ["k"]), [("a", 1), ("b", 2), ("c", 4), (None, 33)]
    )


def test_null_safe_join_matches_null_keys(spark):
    left = table(spark, "k string", [("a",), (None,), ("z",)])
    right = table(spark, "k string, v int", [("a", 1), (None, 2)])
    assert_rows(join_null_safe(left, right, ["k"]), [("a", 1), (None, 2)])


def test_top_n_sorts_nulls_last_and_breaks_ties_by_key(spark):
    scores = table(
        spark, "k string, v int", [("n", None), ("b", 5), ("a", 5), ("c", -1)]
    )
    assert_rows(
        top_n(scores, 3, F.desc("v"), "k"), [(1, "a", 5), (2, "b", 5), (3, "c", -1)]
    )


def test_union_by_name_fills_missing_columns_with_null(spark):
    tables = [
        table(spark, "a int", [(1,), (1,)]),
        table(spark, "b int, a int", [(2, 3)]),
    ]
    assert_rows(union_by_name(tables), [(1, None), (1, None), (3, 2)])


@pytest.mark.parametrize(
    "max_bytes, join", [(10**7, "BroadcastHashJoin"), (0, "skew=true")]
)
def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(
    spark, configured, max_bytes, join
):
    skewed_key = "if(id % 3 = 0, 0, id % 500) AS k"
    records = spark.range(0, 90000, 1, 8).selectExpr("xxhash64(id)", skewed_key)
    with configured(WITHOUT_BROADCAST):
        joined = records.join(
            materialize_for_join(records.groupBy("k").count(), max_bytes), "k", "left"
        )
        assert joined.toArrow().num_rows == 90000
    assert join in physical_plan(joined)


def test_many_rows_in_small_files_are_not_broadcast(spark):
    materialized = materialize(spark.range(600_000).selectExpr("id % 2 AS k"))
    assert not is_small(materialized) and is_small(materialized.where("k = 0"))


def test_deduplication_keeps_similar_but_distinct_rows(spark):
    # Synthetic values covering delimiters, escape sequences and invalid UTF-8 bytes.
    texts = [
        None,
        b"",
        b" ",
        b",",
        b",,",
        b"%",
        b"%25",
        b"%2C",
        b"1",
        b"1,",
        b"\xe3",
        b"\xe7",
    ]
    distinct_rows = list(
        product([1, None], texts, texts, [None, 1, 11, -1], [None, 1, 11])
    )
    records = table(spark, "k int, a binary, b binary, c int, d int", distinct_rows * 2)
    records = records.withColumns({name: F.col(name).cast("string") for name in "ab"})
    assert_rows(distinct_row_keys(records, "k"), [row[:1] for row in distinct_rows])


def test_deduplication_ignores_sign_of_zero_and_nan(spark):
    hours = [(1, 0.0), (1, -0.0), (2, np.nan), (2, -np.nan), (2, None)]
    records = table(spark, "k int, hours double", hours)
    assert_rows(distinct_row_keys(records, "k"), [(1,), (2,), (2,)])
