"""Tests for rank-order language profiles: agreement with brute force and held-out accuracy."""

import zlib

import pytest
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.llm import jobs
from laborfisc.llm.language import identify_language, fit_language_profiles
from tests.compare import assert_rows, rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)

# Alphabets of synthetic languages. The last two are identical to force a tie.
LETTERS = {"aa": "aeinrst", "bb": "äösßenr", "cc": "дянет", "dd": "дянет"}


def test_distances_match_brute_force_and_ties_break_alphabetically(spark):
    samples = {
        lang: [random_text(n, 300, letters=LETTERS[lang]) for n in range(3)]
        for lang in LETTERS
    }
    labelled_df = documents(spark, ["unlabelled"], None)
    for lang, texts in samples.items():
        labelled_df = labelled_df.union(documents(spark, [*texts, None, "42"], lang))
    profiles = fit_language_profiles(with_clashing_columns(labelled_df), size=120)

    long_mixed_language_text = "ea " * 360_000 + "дя нет " * 400_000
    texts = EDGE_CASE_TEXTS * 2 + [
        random_text(9, 30, letters=alphabet).title() for alphabet in LETTERS.values()
    ]
    docs = with_clashing_columns(documents(spark, [*texts, long_mixed_language_text]))
    result_df = identify_language(docs, profiles, size=40).select(
        "doc_id", "lang_pred", "score"
    )
    predictions = {row[0]: row[1:] for row in rows(result_df)}
    assert predictions[len(texts)][0] == "cc"

    reference_profiles = {
        lang: brute_force.ngram_profile(texts, 120) for lang, texts in samples.items()
    }
    for doc_id, text in enumerate(texts):
        doc_profile = brute_force.ngram_profile([text or ""], 40)
        distance, lang = min(
            (brute_force.out_of_place_distance(doc_profile, ngrams, 120), lang)
            for lang, ngrams in reference_profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / 120 / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
        assert predictions[doc_id] == expected


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    true_labels = dict(rows(docs.select("doc_id", "lang")))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "leak").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = jobs.language_id(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == held_out_ids
    assert all(row.lang_pred != "leak" and 0 <= row.score <= 1 for row in predictions)
    n_correct = sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    )
    assert n_correct >= 0.98 * len(held_out_ids)


def test_handles_empty_inputs(spark):
    profiles = fit_language_profiles(documents(spark, []))
    result_df = identify_language(documents(spark, ["words"]), profiles)
    assert_rows(result_df.select("lang_pred", "score"), [("und", 0)])
    assert identify_language(documents(spark, []), {"aa": [97]}).collect() == []


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(JobError, match="languages"):
        fit_language_profiles(spark.range(300).selectExpr("'a' AS text", "id AS lang"))
