"""Tests for lossless WARC round trips with bounded chunk sizes. All test data is synthetic."""

import gzip
import hashlib
import tracemalloc
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from laborfisc.llm import jobs, warc, warc_format
from laborfisc.plain_sql import load_sql
from tests.compare import assert_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    random_text,
    sql_rows,
)

COLUMNS = "page_id long, url string, html string"
NESTED = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
HTMLS = [
    *EDGE_CASE_TEXTS,
    NESTED,
    "é" * 50,
    "a" * 99,
    "b" * 128,
    random_text(1, 20_000),
] * 2
URLS = [
    "http://example.org/é",
    None,
    "",
    "http://example.org/a b\r\nWARC-Type: revisit",
]


@pytest.fixture
def pages(spark):
    return table(
        spark, COLUMNS, [(n - 3, URLS[n % 4], html) for n, html in enumerate(HTMLS)]
    )


def test_shuffled_chunks_round_trip_across_multiple_archives(spark, pages, tmp_path):
    archive_dir = str(tmp_path / "páginas de 2020")
    chunks_df = warc.chunk_pages(with_clashing_columns(pages), chunk_bytes=64).orderBy(
        "data"
    )
    assert warc.write_archives(chunks_df, archive_dir, archive_bytes=500).count() > 8
    result_df = warc.read_archives(spark, archive_dir, chunk_bytes=50)

    html_by_id = dict(enumerate(HTMLS, -3))
    expected = brute_force.archive_records(html_by_id)
    payloads = defaultdict(bytes)
    for chunk in sorted(result_df.collect(), key=lambda chunk: chunk.chunk_no):
        payloads[chunk.record_id] += chunk.data
        running_digest = hashlib.sha256(payloads[chunk.record_id]).hexdigest()
        assert (
            len(chunk.data) <= 50 and chunk.running_digest == f"sha256:{running_digest}"
        )
    assert payloads == {
        f"urn:page:{key}": (
            (html or "").encode() if expected[key][2] == "response" else b""
        )
        for key, html in html_by_id.items()
    }
    index_df = warc.build_record_index(result_df).select(
        "payload_bytes", "sha256", "record_type", "is_intact"
    )
    assert_rows(
        index_df,
        [(*row[:3], row[2] == "response" or None) for row in expected.values()],
    )


def test_round_trip_job_keeps_duplicates_and_drops_null_ids(spark, pages, tmp_path):
    extra_df = pages.filter("page_id IN (3, 16)").union(
        table(spark, COLUMNS, [(None, None, "x")])
    )
    pages.union(extra_df).write.parquet(str(tmp_path / "pages.parquet"))
    expected = brute_force.archive_records(dict(enumerate(HTMLS, -3)))
    result_df = jobs.warc_round_trip(spark, str(tmp_path))
    assert_rows(result_df, [(key, *expected[key]) for key in [*expected, 3, 16]])


def test_round_trip_job_matches_reference_sql(spark, medium_dir):
    expected = sql_rows(load_sql("warc_round_trip"), medium_dir, "pages")
    assert_rows(jobs.warc_round_trip(spark, medium_dir), expected)


def test_written_record_follows_warc_format(spark, tmp_path):
    page_df = table(spark, COLUMNS, [(7, "http://example.org/", "<p>")])
    warc.write_archives(
        warc.chunk_pages(page_df, datetime(2020, 1, 2, tzinfo=UTC)), str(tmp_path)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    block = "HTTP/1.1 200 \r\nContent-Type: text/html; charset=utf-8\r\n"
    block += "Content-Length: 3\r\n\r\n<p>"
    assert gzip.decompress(archive.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\n"
        "WARC-Date: 2020-01-02T00:00:00Z\r\nWARC-Target-URI: http://example.org/\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'<p>').hexdigest()}\r\n"
        "Content-Type: application/http;msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )


def test_task_retry_after_write_does_not_duplicate_records(spark, pages, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    chunks_df = warc.chunk_pages(pages)
    warc.write_archives(
        chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema),
        str(tmp_path),
        in_order=True,
    )
    (tmp_path / "orphan.warc.gz").write_bytes(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    assert warc.build_record_index(
        warc.read_archives(spark, str(tmp_path))
    ).count() == len(HTMLS)


def test_write_fails_on_missing_chunk(spark, pages, tmp_path):
    chunks_df = warc.chunk_pages(pages, chunk_bytes=64).filter("chunk_no != 1")
    with pytest.raises(PySparkException, match="out of order"):
        warc.write_archives(chunks_df, str(tmp_path))


def test_reads_third_party_archives_and_reports_truncated_file(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain;\r\n x=1\r\n"
    record += b"WARC-Record-ID: <urn:x:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "with space.warc").write_bytes(record)
    result_df = warc.read_archives(spark, str(tmp_path)).select(
        "record_id", "media_type", "data"
    )
    assert_rows(result_df, [("urn:x:1", "text/plain; x=1", b"hello")])
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(PySparkException, match="cut.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reading_large_record_uses_bounded_memory(tmp_path):
    with (tmp_path / "huge.warc").open("w+b") as archive:
        archive.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 2**26)
        archive.truncate(archive.tell() + 2**26)
        archive.seek(0)
        tracemalloc.start()
        n_bytes = sum(
            len(chunk["data"]) for chunk in warc_format.read_chunks(archive, 2**16)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert n_bytes == 2**26 and peak_bytes < 2**20


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(warc.chunk_pages(table(spark, COLUMNS, [])), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
