"""Tests that rolling-hash repetition counts match direct comparison of n-grams and lines."""

from pyspark.sql import functions as F

from laborfisc.llm import jobs
from laborfisc.llm.repetition import QualityRules, apply_quality_rules
from tests.compare import assert_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)


def unique_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_counts_match_brute_force(spark):
    lines = "a b\n\na b\n \n \na b \na b\r\nä ö\nä ö\na b"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(n, n * 7, vocabulary=2 + n % 3, letters="aé漢")
            for n in range(30)
        ),
        *(
            lines,
            lines,
            "# <b> 5% & $ * |",
            "abcdefgh1 abcdefgh2 " * 9,
            random_text(1, 70_000, 4),
        ),
    ]
    docs = documents(spark, texts)
    results = apply_quality_rules(
        with_clashing_columns(docs.union(docs.filter("doc_id = 9")))
    ).collect()
    assert len(results) == len(texts) + 1
    for row in results:
        expected = brute_force.quality_counts(row.text)
        words = brute_force.WORD.findall(row.text or "")
        for ngram_size in (3, 5, 10):
            repeated_positions = brute_force.repeated_word_positions(words, ngram_size)
            expected[f"dup_{ngram_size}gram_chars"] = sum(
                len(words[pos]) for pos in repeated_positions
            )
        assert {name: row[name] for name in expected} == expected
        assert row.measured == "extra" and not (row.base_failed and row.kept)


def test_reports_failed_rule_names_and_accepts_values_at_threshold(spark):
    repeated_passage = unique_words(9, "r")
    failed_rules_by_text = {
        unique_words(20): "",
        unique_words(19): "too_short",
        f"{repeated_passage} {unique_words(42)} {repeated_passage}": "",
        f"{repeated_passage} {unique_words(41)} {repeated_passage}": "repeated_windows",
        f"{unique_words(30)}\nhome\nhome": "repeated_lines",
        " ".join(f"the same three w{i}" for i in range(9)): "repeated_3grams",
        f"{unique_words(20)}##": "",
        f"{unique_words(20)}###": "symbols",
        unique_words(20, "LOUD"): "capitals",
    }
    result_df = apply_quality_rules(
        documents(spark, list(failed_rules_by_text)),
        QualityRules(max_coverage_pct={3: 60}),
    )
    expected = [
        (text, failed_rules, not failed_rules)
        for text, failed_rules in failed_rules_by_text.items()
    ]
    assert_rows(result_df.select("text", "failed_rules", "kept"), expected)


def test_job_filters_documents_by_quality_without_a_shuffle(spark, medium_dir):
    result_df = jobs.quality_rules(spark, medium_dir)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    labelled_df = result_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    by_quality = labelled_df.filter("n_words >= 20").groupBy("quality")
    retention_rates = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.95


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
