"""Tests that the Jaccard join has no false negatives or positives at any chunk or block size."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.llm import jaccard, jobs, shingles
from laborfisc.llm.components import connected_components
from laborfisc.llm.jaccard import drop_near_duplicates, jaccard_join
from laborfisc.operators import joins
from laborfisc.plain_sql import load_sql
from tests.compare import assert_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    apply_random_edits,
    random_text,
    sql_rows,
)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@settings(max_examples=300, deadline=None)
@given(
    n_shared=st.integers(1, 300),
    threshold=st.sampled_from(["1/5", "1/2", "3/4", "9/10", "1"]),
    levels=st.lists(st.integers(1, 14), min_size=1, max_size=4),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(n_shared, threshold, levels, seed):
    rng = np.random.default_rng(seed)
    ratio = Fraction(threshold)
    union_size = int(n_shared / ratio)
    tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
    token_levels = np.sort(rng.choice(levels, union_size))
    # Worst case: the tokens unique to either set are the rarest.
    membership = np.concatenate(
        [rng.random(union_size - n_shared) < rng.random(), np.full(n_shared, 2)]
    )
    if seed % 2:
        rng.shuffle(membership)
    left, right = (
        shingles.compute_signatures(
            tokens[membership != side], token_levels[membership != side], ratio
        )
        for side in (0, 1)
    )
    assert set(left) & set(right)


def test_indexes_rare_tokens_individually_and_frequent_tokens_in_linearly_many_combinations():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    rare, frequent = (
        shingles.compute_signatures(tokens, np.full(len(tokens), level), Fraction(3, 4))
        for level in (1, 12)
    )
    assert rare.tolist() == tokens[:5001].tolist()
    assert not set(frequent) & set(tokens)
    assert len(frequent) < 4 * len(tokens)


def test_intersection_sizes_are_exact_across_chunks():
    rng = np.random.default_rng(1)
    sets = [rng.permutation(9000)[: rng.integers(0, 5000)] for _ in range(9)]
    expected = [
        [len(set(left) & set(right)) for right in sets[4:]] for left in sets[:4]
    ]
    assert shingles.intersection_sizes(sets[:4], sets[4:]).tolist() == expected


def test_join_matches_brute_force_with_small_chunks_and_blocks(spark):
    base = random_text("base", 90)
    passage = random_text("passage", 60)
    long_text = random_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base, i, i % 5) for i in range(120)),
        *(f"{random_text(i, i % 12)} {passage}" for i in range(50)),
        *(numbered_words(start, start + 40) for start in range(200, 100, -5)),
        # Sharing 3 of 4 shingles is exactly at the threshold; 2 of 3 is below it.
        *(numbered_words(0, end) for end in (6, 7, 8)),
        *(
            "Two Words",
            "two\n words",
            "two words more",
            "É b",
            "é b",
            long_text,
            apply_random_edits(long_text, 0, 200),
        ),
    ]
    docs = documents(spark, texts)
    edge_case_df = docs.filter("doc_id = 20").union(
        table(spark, COLUMNS, [(None, base, None, None, 0)])
    )
    result_df = jaccard_join(
        with_clashing_columns(docs.union(edge_case_df)),
        chunk_bytes=80_000,
        block_tokens=20_000,
    )
    expected = brute_force.jaccard_join(dict(enumerate(texts)))
    assert_rows(result_df, [(doc_id, *expected[doc_id]) for doc_id in [*expected, 20]])


def test_custom_threshold_and_shingle_size_with_frequent_words(spark):
    texts = [random_text(i, 2 + i % 25, vocabulary=7) for i in range(150)]
    expected = brute_force.jaccard_join(dict(enumerate(texts)), "0.4", 2)
    result_df = jaccard_join(documents(spark, texts), 0.4, 2, block_tokens=2000)
    assert_rows(result_df, [(doc_id, *values) for doc_id, values in expected.items()])


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_templated_documents_match_brute_force(spark, monkeypatch, may_broadcast):
    def fill_template(name: str, n_unique: int) -> list[str]:
        suffixes = (
            " ".join(f"{name}-{n_unique}-{n}-{word}" for word in range(n_unique))
            for n in range(6)
        )
        return [f"{random_text(name, 64)} {suffix}" for suffix in suffixes]

    # With 60 shared shingles, 10 unique ones each put a pair at the threshold and 11 below it.
    texts = [
        *fill_template("apart", 11),
        *fill_template("tied", 10),
        *fill_template("sizes", 1),
        *fill_template("sizes", 15),
    ]
    texts += [
        *fill_template("joined", 11),
        random_text("joined", 64),
        random_text("joined", 64).upper(),
    ]
    texts += texts[1::4]
    monkeypatch.setattr(joins, "is_small", lambda *_: may_broadcast)
    expected = brute_force.jaccard_join(dict(enumerate(texts)))
    result_df = jaccard_join(documents(spark, texts))
    assert_rows(result_df, [(doc_id, *values) for doc_id, values in expected.items()])


def test_templated_documents_collapse_to_one_row_before_tiling(spark, monkeypatch):
    assignment_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(assignments, sets):
        assignment_counts.append(assignments.count())
        return original_tiles(assignments, sets)

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    text = F.concat(F.lit(f"{random_text('page', 40)} session "), "id").alias("text")
    result_df = jaccard_join(spark.range(30_000).select("id", text), id_col="id")
    assert_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 29_999, 30_000)]
    )
    assert assignment_counts == [1]


def test_job_matches_reference_sql(spark, small_dir):
    expected = sql_rows(load_sql("jaccard_join"), small_dir, "documents")
    assert_rows(jobs.jaccard_join(spark, small_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base = random_text("base", 200)
    docs = with_clashing_columns(
        documents(
            spark, [None, "", apply_random_edits(base, 1, 1), base, base, "other", None]
        )
    )
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id IN (3, 5)")))
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "extra") for doc_id in (0, 1, 2, 5, 6)],
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_rows(
        jaccard_join(documents(spark, texts)), [(n, 0, n, 0) for n in range(len(texts))]
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(JobError, match="threshold"):
        jaccard_join(documents(spark, []), 0)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(nodes, nodes[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (100, 500),
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    roots = brute_force.smallest_reachable(adjacency)
    expected = [(node, root) for node, root in roots.items() if node != root]
    result_df = connected_components(
        table(spark, "a long, b long", [*edges, (77, 77), (78, None)])
    )
    assert_rows(result_df, expected)
