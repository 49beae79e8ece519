"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory.
All but the last return the `documents` schema. Each result is materialized to shared storage
before the next stage reads it, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc.llm import jaccard, jobs, language, mixing, packing, pii
from laborfisc.llm.frames import limit_arrow_batch_size
from laborfisc.sources.scratch import materialize
from laborfisc.sources.tables import read_source_as_stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Below this score, very few of a document's n-grams match the closest language profile.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    Profiles are fitted on all documents with a language label; if there are none, the result is
    empty. Unlabelled documents are scored on their text alone. Retained rows are unchanged.
    """
    docs = limit_arrow_batch_size(docs)
    scored_docs = language.identify_language(docs, language.fit_language_profiles(docs))
    return scored_docs.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents with null text or no words are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(
        limit_arrow_batch_size(docs).select(*DOCUMENT_COLUMNS)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. Rows without PII are unchanged."""
    redacted = pii.redact(pii.find_personal_data(docs))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    Upsampled copies keep the original document id.
    """
    mixed = mixing.mix_sources(docs, jobs.assign_round_robin_weights(docs))
    return mixing.explode_copies(mixed).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and sequence position."""
    packed = packing.pack_documents(
        limit_arrow_batch_size(docs), jobs.load_word_vocabulary()
    )
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the source `documents` table. Empty input gives empty output."""
    docs = read_source_as_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
