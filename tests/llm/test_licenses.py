"""Tests that the filtered join matches a brute-force comparison of all blocks and templates."""

import random

import pytest

from laborfisc.errors import JobError
from laborfisc.llm import jobs
from laborfisc.llm.license_notices import PHRASES, TEMPLATES
from laborfisc.llm.licenses import scan_licenses
from tests.compare import assert_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    apply_random_edits,
    random_text,
)


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    # Synthetic documents containing intact, edited and shuffled license notices.
    notices = [text for _, text in TEMPLATES]
    notices += [apply_random_edits(f"{text} x y", text, 1) for text in notices]
    notices += [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in notices[:20]
    ]
    texts = [
        f"{random_text(text, rng.randrange(90))}\n{text} {random_text(1, 9)}"
        for text in notices
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ends with CC",
        "BY-NC begins",
        f"{random_text(2, 60_000)} {' '.join(notices)}",
    ]
    docs = documents(spark, texts)
    docs = with_clashing_columns(docs.union(docs.filter("doc_id = 1")))

    results = scan_licenses(docs, threshold=float(threshold)).collect()
    assert sorted(row.doc_id for row in results) == sorted([1, *range(len(texts))])
    for row in results:
        text = texts[row.doc_id]
        assert row.n_words == len(
            brute_force.LICENSE_WORD.findall(brute_force.lower(text))
        )
        assert row.places == brute_force.phrase_positions(text, PHRASES)
        assert row.matches == brute_force.template_matches(text, TEMPLATES, threshold)


def test_job_reports_phrase_matches_and_adds_template_labels(spark, tmp_path):
    texts = [
        "ALL rights\nreserved; see CC-BY-NC or cc by",
        "Released under\n  the MIT license.",
        "écc by, all rights_reservedé",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        jobs.license_scan(spark, str(tmp_path)),
        [
            (0, 10, 3, 0, 8, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
            (1, 5, 0, None, None, "", "mit", 1.0),
            (2, 5, 0, None, None, "", "", 0.0),
            (3, 0, 0, None, None, "", "", 0.0),
        ],
    )


@pytest.mark.parametrize("records", [[], [(None,) * 5]])
def test_handles_empty_input_and_all_null_row(spark, records):
    result_df = scan_licenses(table(spark, COLUMNS, records))
    assert result_df.collect() == [(None, 0, [], [], [], 0.0)] * len(records)


def test_rejects_single_word_template(spark):
    with pytest.raises(JobError, match="two words"):
        scan_licenses(documents(spark, []), [("mit", "MIT")])
