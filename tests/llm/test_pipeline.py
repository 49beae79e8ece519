"""Tests that each pipeline stage applies to the previous stage's output. All texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from laborfisc.sources.scratch import materialize
from tests.compare import table
from tests.llm.corpus import (
    COLUMNS,
    with_clashing_columns,
    documents,
    apply_random_edits,
    random_text,
)


def test_stages_run_end_to_end(spark):
    clean_texts = [random_text(seed, 120) for seed in range(30)] + [
        random_text("long", 20_000)
    ]
    pii_text = f"{random_text('private', 100)} someone@example.com"
    rejected_texts = [
        None,
        "",
        "1234 !!",
        clean_texts[0],
        apply_random_edits(clean_texts[1], 0, 1),
    ]
    docs = documents(spark, [*clean_texts, pii_text, *rejected_texts])
    other_language_df = table(
        spark, COLUMNS, [(99, random_text(0, 50, letters="дянет"), None, None, None)]
    )
    docs = docs.union(other_language_df).union(docs.filter("doc_id = 5"))

    results, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, with_clashing_columns(docs), "unused"))
        results[name] = docs.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in results[stage_name])

    assert get_doc_ids("language_id") == sorted([*range(32), 5, 35, 36])
    assert get_doc_ids("near_duplicates") == get_doc_ids("pii") == list(range(32))
    expected_texts = dict(
        enumerate([*clean_texts, pii_text.replace("someone@example.com", "[EMAIL]")])
    )
    for row in results["pii"] + results["mixing"]:
        assert (row.text, row.n_chars) == (
            expected_texts[row.doc_id],
            len(expected_texts[row.doc_id]),
        )
    assert max(Counter(get_doc_ids("mixing")).values()) == 2
    assert sorted(
        row.doc_id for row in results["packing"] if row.piece == 0
    ) == get_doc_ids("mixing")
    assert all(row.offset + row.length <= 4096 for row in results["packing"])


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", {3: 2, 4: 1, None: 1}),
        ("near_duplicates", {1: 1, 2: 1, 3: 1, None: 1}),
        ("pii", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
        # 12-word budget: source 'a' has no words and gets 0, 'b' gets 4, and null gets 8 (2 x 4).
        ("mixing", {3: 2, 4: 2, None: 2}),
        ("packing", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
    ],
)
def test_single_stage_handles_nulls_ties_and_duplicate_rows(spark, name, expected):
    records = [
        (1, None, "en", "a", None),
        (2, "", None, "a", 0),
        *[(3, "same words", "en", "b", 10)] * 2,
        (4, "same words", None, None, None),
        (None, "some swords", None, None, 11),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, with_clashing_columns(table(spark, COLUMNS, records)), "unused"
    ).collect()
    assert Counter(row.doc_id for row in result) == expected
    assert name == "packing" or set(result) <= set(records)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
