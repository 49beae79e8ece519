"""Tests that importance weights reflect text quality and Gumbel top-k samples in proportion to them."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laborfisc.llm import jobs, resampling
from laborfisc.llm.frames import add_global_rank
from tests.compare import assert_rows, rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)


def count_ngrams(*texts: str | None) -> Counter:
    tokenized = [brute_force.WORD.findall(text or "") for text in texts]
    return Counter(
        ngram
        for words in tokenized
        for n in (1, 2)
        for ngram in brute_force.grams(words, n)
    )


def test_weights_equal_log_ratio_of_target_and_raw_models(spark):
    target_texts = [random_text(seed, 500, vocabulary=3) for seed in range(40)]
    texts = [
        *target_texts[:3],
        *EDGE_CASE_TEXTS,
        random_text("long", 100_000, vocabulary=6),
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 0")).union(
        table(spark, COLUMNS, [(None,) * 5])
    )
    result_df = resampling.importance_resample(
        with_clashing_columns(docs), documents(spark, target_texts), 99, bits=20
    )

    raw_counts = count_ngrams(*texts, texts[0])
    target_counts = count_ngrams(*target_texts)
    n_buckets = 2**20

    def log_ratio(ngram: tuple) -> float:
        expected = (
            target_counts.total()
            * (raw_counts[ngram] + 1)
            / (raw_counts.total() + n_buckets)
        )
        residual = target_counts[ngram] - expected
        thresholded_residual = math.copysign(
            max(abs(residual) - math.sqrt(expected), 0), residual
        )
        return math.log1p(thresholded_residual / (expected + 1))

    results = result_df.collect()
    assert sorted(row["rank"] for row in results) == list(range(1, len(texts) + 3))
    for row in results:
        doc_ngrams = count_ngrams(None if row.doc_id is None else texts[row.doc_id])
        assert (row.n_features, row.kept) == (
            doc_ngrams.total(),
            doc_ngrams.total() > 0,
        )
        assert row.log_weight == pytest.approx(
            sum(n * log_ratio(ngram) for ngram, n in doc_ngrams.items())
        )


def test_sampling_is_proportional_to_weights_and_deterministic(spark):
    raw_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'even', 'odd') AS text"
    )
    target_df = raw_df.filter("doc_id % 2 = 0 OR doc_id % 6 = 1")
    baseline, repartitioned = (
        rows(
            resampling.importance_resample(docs, target_df, 2000, bits=6).filter("kept")
        )
        for docs in (raw_df, raw_df.repartition(3))
    )
    assert len(baseline) == 2000 and baseline == repartitioned
    assert sum(row[0] % 2 == 0 for row in baseline) / 2000 == pytest.approx(
        0.75, abs=0.035
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_excludes_held_out_low_quality_documents(spark, data_dir, scale):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 2 = 0")
    held_out_labels = labels.filter("doc_id % 2 = 1")
    k = round(docs.count() * train_labels.agg(F.avg("quality")).first()[0])
    result_df = resampling.importance_resample(
        docs, docs.join(train_labels.filter("quality = 1"), "doc_id"), k
    )
    retention_df = (
        result_df.join(held_out_labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    retention_rates = dict(retention_df.collect())
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.2


def test_job_sample_size_follows_labelled_high_quality_fraction(spark, small_dir):
    high_quality_fraction = (
        spark.read.parquet(f"{small_dir}/labels.parquet")
        .agg(F.avg("quality"))
        .first()[0]
    )
    results = jobs.quality_resampling(spark, small_dir).collect()
    eligible = [
        row for row in results if row.log_unwanted <= math.log(resampling.UNWANTED_ODDS)
    ]
    expected_count = round(
        round(high_quality_fraction * len(results)) * len(eligible) / len(results)
    )
    assert (
        sum(row.kept for row in results)
        == sum(row.kept for row in eligible)
        == expected_count
    )


def test_job_excludes_held_out_toxic_documents(spark, data_dir, tmp_path):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    labels.filter("doc_id % 3 != 1").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.1" / "documents.parquet"
    )
    result_df = jobs.quality_resampling(spark, str(tmp_path))
    held_out_groups = result_df.join(labels.filter("doc_id % 3 = 1"), "doc_id").groupBy(
        "quality", "toxic"
    )
    retention_rates = {
        row[:2]: row[2]
        for row in held_out_groups.agg(F.avg(F.col("kept").cast("int"))).collect()
    }
    assert (
        retention_rates[1, 0] >= 0.97
        and retention_rates[1, 1] <= 0.2
        and retention_rates[0, 0] <= 0.2
    )


def test_single_toxic_word_does_not_exclude_long_document(spark):
    # "blorp" is a placeholder for a toxic word.
    def make_toxic_text(seed: object, n_words: int, n_toxic_words: int) -> str:
        return random_text(seed, n_words, vocabulary=7) + " blorp" * n_toxic_words

    examples_df = documents(
        spark, [make_toxic_text(n, 100, 3 * (n < 10)) for n in range(60)]
    )
    texts = [
        make_toxic_text("a", 100, 2),
        make_toxic_text("b", 5000, 1),
        make_toxic_text("c", 100, 0),
        None,
    ]
    nullable_toxic_flag = F.when(F.col("doc_id") < 10, True)
    raw_df = documents(spark, texts)
    result_df = resampling.importance_resample(
        raw_df, examples_df, 4, unwanted=nullable_toxic_flag
    )
    assert_rows(
        result_df.select("doc_id", "kept"),
        [(0, False), (1, True), (2, True), (3, False)],
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["a b", "c"])
    empty_df = documents(spark, [])
    assert resampling.importance_resample(empty_df, docs, 1).collect() == []
    result_df = resampling.importance_resample(docs, empty_df, 1)
    assert_rows(result_df.select("log_weight", "kept"), [(0, True), (0, False)])


def test_global_rank_is_consecutive_across_partitions(spark, configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked_df = add_global_rank(
            spark.range(3000), [F.expr("id % 3 = 0").desc(), F.desc("id")]
        )
    expected_order = sorted(range(3000), key=lambda row_id: (row_id % 3 != 0, -row_id))
    assert_rows(ranked_df, zip(expected_order, range(1, 3001)))
