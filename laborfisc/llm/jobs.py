"""Jobs that run the corpus operators on the Parquet tables in a source directory.

`documents` has doc_id, text, lang, source and n_chars; `labels` has doc_id, quality and toxic for
a subset of the documents; `embeddings` has vec_id and embedding; `pages` has page_id, url and html.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc.errors import MissingInputError
from laborfisc.llm import (
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    pii,
    repetition,
    resampling,
    warc,
)
from laborfisc.llm.frames import add_global_rank
from laborfisc.llm.pii_labelers import BASE_PII_TYPES
from laborfisc.llm.token_ids import Vocabulary
from laborfisc.operators.joins import materialize_for_join
from laborfisc.sources.scratch import materialize, scratch_dir
from laborfisc.sources.tables import read_source_as_stored

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def jaccard_join(
    spark: SparkSession,
    source_dir: str,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and link count."""
    return jaccard.jaccard_join(
        _read_documents(spark, source_dir), threshold, shingle_words
    )


def sequence_packing(
    spark: SparkSession,
    source_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id CRC-32."""
    docs = _read_documents(spark, source_dir)
    pieces = packing.tokenize_pieces(
        docs, load_word_vocabulary(tokenizer_dir), capacity
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(pieces, packing.compute_num_pools(docs), capacity)


def source_mixing(
    spark: SparkSession,
    source_dir: str,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the word count sampled from each document, with round-robin source weights 3, 1, 2."""
    docs = _read_documents(spark, source_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    weights = assign_round_robin_weights(doc_sizes)
    mixed = mixing.mix_sources(
        doc_sizes, weights, budget_share, max_epochs, seed, F.col("size")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_scan(
    spark: SparkSession, source_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Scan each document for license phrases and identify the license notices it contains."""
    return licenses.scan_licenses(
        _read_documents(spark, source_dir), threshold=threshold
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(licenses.sorted_labels("places.label"), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's repetition metrics, whether it is kept, and the rules it fails."""
    results = repetition.apply_quality_rules(_read_documents(spark, source_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def nearest_neighbours(
    spark: SparkSession, source_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest of all embeddings for each id that is a multiple of `query_every`."""
    vectors = read_source_as_stored(spark, source_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(vectors, queries, neighbours.SearchConfig(k))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII as `kind:start:end`, with counts and a hash of its base spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_base_spans(pii_type: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == pii_type)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return pii.find_personal_data(_read_documents(spark, source_dir)).select(
        "doc_id",
        *(
            count_base_spans(pii_type).alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_resampling(
    spark: SparkSession, source_dir: str, keep_share: float | None = None, seed: int = 0
) -> DataFrame:
    """Score documents by similarity to high-quality, non-toxic examples and flag those sampled.

    Documents that resemble high-quality but toxic examples are excluded. The sample is drawn from
    the rest and sized by `keep_share`, which defaults to the fraction of labelled documents that
    are high quality. If there are no labels, every document with at least one word is sampled.
    """
    docs = _read_documents(spark, source_dir).select("doc_id", "text")
    labels = read_source_as_stored(spark, source_dir, "labels")
    high_quality = (
        labels.filter("quality = 1")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    if keep_share is None:
        keep_share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    target = docs.join(materialize_for_join(high_quality), "doc_id")
    k = round(keep_share * docs.count())
    return resampling.importance_resample(
        docs, target, k, seed, unwanted=F.col("toxic") == 1
    )


def warc_round_trip(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and list the records read back."""
    output_dir = archive_dir or scratch_dir(spark, "warc")
    pages = read_source_as_stored(spark, source_dir, "pages")
    warc.write_archives(warc.chunk_pages(pages), output_dir, in_order=True)

    def parse_page_id(record_id_col: str) -> Column:
        return F.substring_index(record_id_col, warc.PAGE_URN, -1).cast("long")

    return warc.build_record_index(warc.read_archives(spark, output_dir)).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.col("sha256").alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = _read_documents(spark, source_dir).withColumn("held_out", fold == 1)
    profiles = language.fit_language_profiles(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = add_global_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return sources.select("source", F.lit(list(weights))[weight_idx].alias("weight"))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Name the folder of {TOKENIZER_FILE}, or set TOKENIZER_DIR"
        )
    return Vocabulary(
        os.path.join(directory, TOKENIZER_FILE), END_OF_DOCUMENT_ID, by_word=True
    )


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_as_stored(spark, source_dir, "documents")
