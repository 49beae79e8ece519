"""Tests for LSH forest recall, exact scores and result ordering against brute force."""

import math
import tracemalloc
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from laborfisc.llm import jobs
from laborfisc.llm.neighbours import (
    LSHForest,
    SearchConfig,
    _search_shard,
    nearest_neighbours,
)
from tests.compare import assert_rows, rows, table
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns

COLUMNS = "vec_id long, embedding array<double>"


def recall(results: list[tuple], vectors: dict, k: int = 5) -> float:
    """Return recall@k, asserting that scores and ordering match brute force."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query, _, neighbour, score in results:
        neighbours_by_query[query].append((neighbour, score))
    for query, neighbours in neighbours_by_query.items():
        exact = brute_force.nearest(vectors, query, len(vectors))
        ids = [vec_id for vec_id, _ in neighbours]
        assert len(ids) == k and ids == [vec_id for vec_id, _ in exact if vec_id in ids]
        assert dict(neighbours) == pytest.approx(
            {vec_id: dict(exact)[vec_id] for vec_id in ids}, abs=1e-12
        )
        hits += len(set(ids) & {vec_id for vec_id, _ in exact[:k]})
    return hits / (k * len(neighbours_by_query))


def test_job_meets_recall_target(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    vectors = dict(
        rows(spark.read.parquet(f"{input_dir}/embeddings.parquet").drop("label"))
    )
    results = rows(jobs.nearest_neighbours(spark, input_dir))
    assert {row[0] for row in results} == {
        vec_id for vec_id in vectors if vec_id % 50 == 0
    }
    assert recall(results, vectors) >= 0.95


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    points = np.random.default_rng(7).normal(size=(900, 16))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, COLUMNS, list(vectors.items()))
    results = rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), shard_values=10_000
        )
    )
    assert len(results) == 900 and recall(results, vectors) >= 0.95
    assert [row[2] for row in results if row[0] == 30] == [0, 3, 6, 9, 12]


def test_search_on_clustered_data_visits_few_vectors():
    rng = np.random.default_rng(8)
    points = np.repeat(rng.normal(size=(300, 32)), 10, axis=0) + rng.normal(
        0, 0.2, (3000, 32)
    )
    forest = LSHForest(points, SearchConfig())
    visited = np.arange(3000) == 0
    neighbours, _ = forest.nearest(
        points[0], forest.hash_strings(points[:1])[0], visited
    )
    assert set(neighbours) <= set(range(1, 10)) and visited.sum() < 30


def search_batch(
    forest: LSHForest, points: np.ndarray, queries: list[int]
) -> list[tuple]:
    """Query the selected points in one batch and return (query, neighbour, score) tuples."""
    self_mask = np.arange(len(points))[:, None] == queries
    pairs, scores = forest.nearest(
        points[queries], forest.hash_strings(points[queries]), self_mask
    )
    neighbours, query_indices = np.unravel_index(pairs, self_mask.shape)
    return list(zip(np.take(queries, query_indices), neighbours, scores))


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(3, 0.5, 4),
        SearchConfig(400),
        SearchConfig(recall=1),
    ],
)
def test_batch_search_matches_individual_queries(search):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(300, 13))
    points[::3] = points[0]
    points[1::6] = points[1] + rng.normal(0, 1e-8, (50, 13))
    forest = LSHForest(points, search)
    queries = list(range(40))
    individual_results = [
        row for query in queries for row in search_batch(forest, points, [query])
    ]
    assert search_batch(forest, points, queries) == individual_results


def test_search_on_unclustered_data_scores_few_pairs_individually():
    points = np.random.default_rng(10).normal(size=(5000, 64))
    shard = pa.table({"id": np.arange(5000), "vector": list(points)})
    with patch.object(np, "einsum", wraps=np.einsum) as einsum_spy:
        assert len(_search_shard(shard, shard[:128], SearchConfig())) == 128 * 5
    assert (
        sum(len(call.args[1]) for call in einsum_spy.call_args_list) < 128 * 5000 / 10
    )


def test_batch_search_on_identical_vectors_uses_less_memory_than_index_build():
    points = np.ones((3000, 8))
    tracemalloc.start()
    try:
        forest = LSHForest(points, SearchConfig())
        _, build_peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        results = search_batch(forest, points, list(range(64)))
        assert tracemalloc.get_traced_memory()[1] < build_peak_bytes
    finally:
        tracemalloc.stop()
    assert [row[1] for row in results if row[0] == 2] == [0, 1, 3, 4, 5]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    records = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [-2.0, 0.0]),
        (3, [-2.0, 0.0]),
    ]
    records += [
        (4, [1.0, 2.0, 3.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(table(spark, COLUMNS, records))
    assert_rows(
        nearest_neighbours(vectors_df, vectors_df),
        [
            (1, 1, 2, 0),
            (1, 2, 3, -1),
            (2, 1, 1, 0),
            (2, 2, 3, 0),
            (3, 1, 2, 0),
            (3, 2, 1, -1),
        ],
    )


def test_ignores_duplicate_and_null_rows_across_batches(spark):
    records = list(enumerate(np.random.default_rng(11).normal(size=(150, 8)).tolist()))
    clean_df = table(spark, COLUMNS, records)
    dirty_df = table(
        spark, COLUMNS, [*records, *records[::2], (None, records[0][1]), (150, None)]
    )
    assert rows(nearest_neighbours(dirty_df, dirty_df)) == rows(
        nearest_neighbours(clean_df, clean_df)
    )
    single_neighbour_df = nearest_neighbours(
        dirty_df.filter("vec_id = 0"), dirty_df
    ).select("query_id", "rank", "vec_id")
    assert_rows(single_neighbour_df, [(query, 1, 0) for query in range(1, 150)])


def test_empty_vector_or_query_table_returns_no_rows(spark):
    vectors_df = table(spark, COLUMNS, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, COLUMNS, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).count()
        == nearest_neighbours(empty_df, vectors_df).count()
        == 0
    )
