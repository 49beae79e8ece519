"""Read and write WARC archives as a chunk table: one row per `record_id` and `chunk_no`.

Every row repeats its record's header fields and holds at most `chunk_bytes` of payload in `data`.
Compression and decompression are streamed, so neither the writer nor the reader buffers a whole
record. The reader adds `running_digest`, the SHA-256 of the payload through the current chunk, so
the last chunk carries the digest of the full payload.

Tasks access the archives through PyArrow filesystems (local or mounted paths, HDFS, S3, GCS).
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from laborfisc.llm import warc_format
from laborfisc.operators.joins import join_skew_aware, materialize_for_join
from laborfisc.sources.files import Files
from laborfisc.sources.scratch import materialize

CHUNK_BYTES = 2**15
ARCHIVE_BYTES = 2**28
MIN_REVISIT_BYTES = 100
PAGE_URN = "urn:page:"

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "refers_to": pa.string(),
        "media_type": pa.string(),
        "http_status": pa.int32(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
    }
)

_READ_CHUNK_SCHEMA = CHUNK_SCHEMA.append(pa.field("running_digest", pa.string()))
_MANIFEST = "_archives"
_BATCH_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**18
_ROW_BYTES = 1000


def chunk_pages(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to a chunk table: one record each, chunks in order.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id becomes the response record and the others become revisit records without a payload. Only
    digests are shuffled to find the duplicates.

    Null html becomes an empty payload, and a page without a URL uses its record id as the target
    URI. Rows with a null id are dropped. Duplicate rows are written again as the same record. Other
    columns are ignored, and empty input gives empty output.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", payload)
    pages = pages.withColumns(
        {"n_bytes": F.length("payload"), "sha": F.sha2("payload", 256)}
    )
    digests = materialize(pages.select("page_id", "sha", "n_bytes"))
    digests = digests.where(F.col("n_bytes") >= min_revisit_bytes).drop("n_bytes")
    canonical_pages = digests.groupBy("sha").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    revisits = join_skew_aware(digests, canonical_pages.where("n > 1"), ["sha"])
    revisits = materialize_for_join(revisits.where("page_id > first").distinct())

    is_revisit = F.col("first").isNotNull()
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("n_bytes"))
    last_chunk_no = (F.greatest(stored_bytes - 1, F.lit(0)) / chunk_bytes).cast("int")

    def slice_chunk(chunk_no: Column) -> Column:
        return F.substring(
            "payload",
            chunk_no * chunk_bytes + 1,
            F.least(stored_bytes, F.lit(chunk_bytes)),
        )

    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks = pages.join(revisits, ["page_id", "sha"], "left").select(
        F.concat(F.lit(PAGE_URN), "page_id").alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").cast("string").alias("target_uri"),
        F.lit(warc_date).alias("warc_date"),
        F.concat(F.lit(PAGE_URN), "first").alias("refers_to"),
        F.lit("text/html; charset=utf-8").alias("media_type"),
        F.lit(200).alias("http_status"),
        F.col("n_bytes").cast("long").alias("payload_bytes"),
        F.concat(F.lit("sha256:"), "sha").alias("payload_digest"),
        last_chunk_no.alias("last"),
        F.posexplode(
            F.transform(F.sequence(F.lit(0), last_chunk_no), slice_chunk)
        ).alias("chunk_no", "data"),
    )
    return chunks.withColumn("is_last", F.col("chunk_no") == F.col("last")).select(
        *CHUNK_SCHEMA.names
    )


def write_archives(
    chunks: DataFrame,
    directory: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a chunk table to a new directory as `.warc.gz` files, one gzip member per record.

    Set `in_order` to skip the shuffle when each record's chunks are contiguous and ordered, as in
    the output of `chunk_pages` and `read_archives`. Missing or out-of-order chunks fail the write.

    Returns the manifest, which is also stored in the directory: `name`, `n_records` and `n_bytes`
    per file. Each task attempt writes its own files and only those of the committed attempt are
    listed in the manifest, so executor loss neither drops nor duplicates records.
    """
    directory = Files(chunks.sparkSession, directory).absolute(directory)
    chunks = chunks.select(*CHUNK_SCHEMA.names)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        while first_chunk := next(rows, None):
            name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
            filesystem, path = _resolve_filesystem(directory)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{name}.open", None, _BUFFER_BYTES
            ) as archive:
                while first_chunk:
                    _write_record(archive, first_chunk, rows)
                    n_records, n_bytes = n_records + 1, archive.tell()
                    first_chunk = next(rows, None) if n_bytes < archive_bytes else None
            filesystem.move(f"{path}/{name}.open", f"{path}/{name}")
            yield pa.record_batch(
                {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    manifest = chunks.mapInArrow(
        write_partition, "name string, n_records long, n_bytes long"
    )
    return materialize(manifest, f"{directory}/{_MANIFEST}")


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return each archive's `path` from the manifest, falling back to a directory listing."""
    filesystem = Files(spark, directory)
    if filesystem.exists(f"{directory}/{_MANIFEST}"):
        manifest = spark.read.parquet(f"{directory}/{_MANIFEST}/*.parquet")
        return manifest.select(
            F.concat(F.lit(f"{filesystem.absolute(directory)}/"), "name").alias("path")
        )
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(directory, "binaryFile", **options).select("path")


def read_archives(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory of plain or gzipped archives into a chunk table, one task per file.

    A response's payload is the body after its HTTP header. A record without a payload yields one
    empty chunk. A corrupt archive fails the read with its path in the error. The result is empty if
    there are no archives.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            filesystem, path = _resolve_filesystem(row["path"])
            try:
                with filesystem.open_input_stream(path, None) as raw:
                    decompressed = (
                        gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                    )
                    stream = io.BufferedReader(decompressed, _BUFFER_BYTES)
                    yield from _to_record_batches(
                        warc_format.read_chunks(stream, chunk_bytes)
                    )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"The archive {path} is damaged: {error}") from error

    paths = list_archives(spark, directory)
    partitioned_paths = paths.repartition(max(paths.count(), 1))
    return partitioned_paths.mapInArrow(
        read_partition, from_arrow_schema(_READ_CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one metadata row per record from the output of `read_archives`, without a shuffle.

    `sha256` is computed from the payload, or taken from the header for revisit records. `is_intact`
    indicates whether the computed and header digests match, and is null for revisit records or if
    the header has no SHA-256 digest.
    """
    header_digest = F.when(
        F.col("payload_digest").startswith("sha256:"), F.col("payload_digest")
    )
    computed_digest = F.when(
        ~F.col("record_type").eqNullSafe("revisit"), F.col("running_digest")
    )
    index_cols = {
        "sha256": F.substring_index(
            F.coalesce(computed_digest, header_digest), ":", -1
        ),
        "is_intact": computed_digest == header_digest,
        "n_chunks": F.col("chunk_no") + 1,
    }
    records = chunks.where("is_last").withColumns(index_cols)
    return records.drop("chunk_no", "is_last", "data", "running_digest")


def _write_record(
    archive: pa.NativeFile, first_chunk: dict, rows: Iterator[dict]
) -> None:
    compressor = zlib.compressobj(1, wbits=zlib.MAX_WBITS | 16)
    archive.write(compressor.compress(warc_format.build_record_headers(first_chunk)))
    chunk, chunk_no = first_chunk, 0
    remaining_bytes = (
        0 if first_chunk["record_type"] == "revisit" else first_chunk["payload_bytes"]
    )
    while chunk and (chunk["record_id"], chunk["chunk_no"]) == (
        first_chunk["record_id"],
        chunk_no,
    ):
        archive.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        if chunk["is_last"] and not remaining_bytes:
            archive.write(
                compressor.compress(warc_format.RECORD_END) + compressor.flush()
            )
            return
        chunk, chunk_no = next(rows, None), chunk_no + 1
    raise ValueError(
        f"The chunks of {first_chunk['record_id']} are out of order or do not add up"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _to_record_batches(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for chunk in chunks:
        pending.append(chunk)
        pending_bytes += len(chunk["data"]) + _ROW_BYTES
        if pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, _READ_CHUNK_SCHEMA)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, _READ_CHUNK_SCHEMA)


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    if hadoop_path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + hadoop_path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", hadoop_path))
