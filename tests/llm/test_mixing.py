"""Tests that mixing meets water-filling targets with whole documents, reproducibly and without UDFs."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from laborfisc.llm import jobs, mixing
from tests.compare import assert_rows, physical_plan, rows, table
from tests.llm import brute_force
from tests.llm.corpus import COLUMNS, EDGE_CASE_TEXTS, with_clashing_columns, documents


def weights(spark, **weight_by_source):
    return table(spark, "source string, weight double", list(weight_by_source.items()))


@pytest.mark.parametrize(
    "share, targets",
    [
        (0, [0, 0, 0]),
        (0.3, [15, 5, 10]),
        (0.8, [20, 20, 40]),
        (1.5, [20, 70, 60]),
        (3, [20, 120, 60]),
    ],
)
def test_capped_source_excess_is_redistributed_by_weight(spark, share, targets):
    records = [(0, 10, 3), (1, 60, 1), (2, 30, 2)]
    sources = table(spark, "k int, source_size long, weight double", records)
    assert_rows(
        mixing.water_fill(sources, share, 2).select("k", "target"), enumerate(targets)
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, tmp_path):
    rng = random.Random(5)
    sources = ["", "B", "a10", "a2", "hot", "é", "￮", "🙂", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 30_000,
        *("w " * rng.randrange(40) for _ in range(6000)),
    ]
    records = [
        (n, text, None, rng.choice(sources + ["hot"] * 4), 0)
        for n, text in enumerate(texts)
    ]
    table(spark, COLUMNS, records).write.parquet(str(tmp_path / "documents.parquet"))
    results = jobs.source_mixing(spark, str(tmp_path)).collect()

    assert {row.doc_id: row.size for row in results} == {
        doc_id: len(brute_force.WORD.findall(text or ""))
        for doc_id, text in enumerate(texts)
    }
    rows_by_source = defaultdict(list)
    for row in results:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    targets = brute_force.water_fill(sizes, dict(zip(sources, [3, 1, 2] * 3)), 1.5, 2)
    for source, source_rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source] and row.copies <= 2 for row in source_rows
        )
        assert [*{row.target for row in source_rows}] == [
            pytest.approx(targets[source])
        ]
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        deviation = abs(sum(row.taken for row in source_rows) - targets[source])
        assert deviation <= max(row.size for row in source_rows) / 2


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "'a' AS source", "'w' AS text"
    )

    def sample_doc_ids(n_partitions: int, seed: int) -> list[tuple]:
        mixed_df = mixing.mix_sources(
            docs.repartition(n_partitions), weights(spark, a=1), 0.1, seed=seed
        )
        return rows(mixing.explode_copies(mixed_df).select("doc_id"))

    baseline = sample_doc_ids(1, 0)
    assert len(baseline) == 6000 and baseline == sample_doc_ids(5, 0) != sample_doc_ids(
        1, 1
    )


def test_mixes_edge_case_rows_and_clashing_columns_without_python_udfs(spark):
    duplicates = [(1, "a b", None, "a", None), (None, "c", None, "a", None)] * 2
    records = [
        *duplicates,
        (2, "d e f", None, "unweighted", None),
        (3, None, None, "hollow", None),
    ]
    docs = with_clashing_columns(table(spark, COLUMNS, records))
    mixed_df = mixing.explode_copies(
        mixing.mix_sources(docs, weights(spark, a=1, hollow=5), 2)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(mixed_df)
    )
    expected = [
        (doc_id, epoch, "extra") for doc_id in (1, None) for epoch in (0, 1)
    ] * 2
    assert_rows(mixed_df.select("doc_id", "epoch", "plan"), expected)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        mixing.mix_sources(
            docs, jobs.assign_round_robin_weights(docs), size=F.col("n_chars")
        ).count()
        == 0
    )
