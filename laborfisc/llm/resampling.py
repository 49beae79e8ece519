"""Select texts that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A text's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k texts without replacement, in proportion to their weights.

A few insults barely lower the weight of an otherwise fluent text, so examples of unwanted text get
a separate model. Texts that are much more likely under it than under the target model are excluded.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc.llm.frames import add_text_metrics, add_global_rank
from laborfisc.llm.words import Words, iter_text_batches
from laborfisc.sources.scratch import materialize

BUCKET_BITS = 18
# A bucket is discriminative if its unwanted-to-target frequency ratio and its G-test statistic
# exceed these thresholds. About one bucket in 10,000 reaches that statistic by chance.
TELLING_RATIO, TELLING_DEVIANCE = 10, 15
# A text is rejected if its unwanted-to-target likelihood ratio exceeds this threshold.
UNWANTED_ODDS = 10


def count_features(
    docs: DataFrame,
    bits: int = BUCKET_BITS,
    text_col: str = "text",
    split_condition: Column | bool = False,
) -> np.ndarray:
    """Count the unigrams and bigrams of all texts in `2 ** bits` hash buckets.

    Returns two rows of counts: row 1 for texts matching `split_condition`, row 0 for the rest.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << bits, np.int64)
        for batch in batches:
            labels = batch["side"].to_numpy()
            for texts in iter_text_batches(batch["text"]):
                buckets, text_indices = _hash_features(texts, bits)
                np.add.at(totals, labels[text_indices] << bits | buckets, 1)
                labels = labels[len(texts) :]
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": totals[nonzero_buckets]})

    label = F.zeroifnull(F.lit(split_condition).cast("long")).alias("side")
    labeled_df = docs.select(F.col(text_col).cast("string").alias("text"), label)
    partial_counts = labeled_df.mapInArrow(count_partition, "bucket long, n long")
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(2 << bits, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts.reshape(2, -1)


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each bucket.

    The ratio is the target count over the count expected in raw text of the same size. Differences
    within one standard deviation are treated as noise. Otherwise the sparsity of a small target
    would penalize every text outside it, especially long ones. An empty target gives all zeros.
    """
    expected = (
        target_counts.sum() * (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    )
    noise = np.clip(target_counts - expected, -np.sqrt(expected), np.sqrt(expected))
    return np.log((target_counts - noise + 1) / (expected + 1))


def unwanted_log_ratios(unwanted: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the unwanted-to-target log probability ratio for each bucket.

    Only discriminative buckets get their own ratio. All others share one ratio just below 1, so an
    isolated word does not get a long text rejected. Returns all zeros if either corpus is empty.
    """
    if not unwanted.any() or not target.any():
        return np.zeros(len(target))
    counts = np.stack([unwanted, target])
    class_proportions = counts.sum(axis=1, keepdims=True) / counts.sum()

    def compute_log_ratio(bucket_counts: np.ndarray) -> np.ndarray:
        return np.subtract(*np.log1p(bucket_counts / class_proportions))

    expected = class_proportions * np.maximum(counts.sum(axis=0), 1)
    deviance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    ratios = compute_log_ratio(counts)
    is_discriminative = (deviance > TELLING_DEVIANCE) & (ratios > np.log(TELLING_RATIO))
    return np.where(
        is_discriminative,
        ratios,
        compute_log_ratio(counts[:, ~is_discriminative].sum(axis=1, keepdims=True)),
    )


def add_log_weights(
    docs: DataFrame,
    ratios: Mapping[str, np.ndarray],
    bits: int = BUCKET_BITS,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_features` and one column per entry in `ratios`, summed over each text's features."""

    def compute_metrics(texts: list[bytes]) -> dict[str, np.ndarray]:
        buckets, text_indices = _hash_features(texts, bits)
        sums = {
            name: np.bincount(text_indices, ratios[name][buckets], len(texts))
            for name in ratios
        }
        return {"n_features": np.bincount(text_indices, minlength=len(texts)), **sums}

    fields = {"n_features": pa.int64(), **dict.fromkeys(ratios, pa.float64())}
    return add_text_metrics(docs, text_col, fields, compute_metrics)


def importance_resample(
    raw_df: DataFrame,
    target_df: DataFrame,
    k: int,
    seed: int = 0,
    bits: int = BUCKET_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    unwanted: Column | bool = False,
) -> DataFrame:
    """Sample `k` rows of `raw_df` that resemble `target_df`. Both models are fit on the full data.

    For every raw row, returns the id, `n_features`, `log_weight`, `score` (log weight per feature,
    comparable across text lengths), the sampling `rank`, `kept` and `log_unwanted`. The noise
    depends only on the seed and the id, so results are deterministic.

    Rows of `target_df` that match `unwanted` are negative examples, and `log_unwanted` is a text's
    unwanted-to-target log-likelihood ratio. Rows whose ratio exceeds `UNWANTED_ODDS` are rejected,
    and `k` shrinks by the rejected fraction so the sample is not backfilled with worse texts.

    Null and blank texts have log weight and score 0. Like rejected rows, they rank last and are
    never kept. Ties are broken by ascending id, nulls first; duplicate rows get consecutive ranks.
    An empty target gives a uniform sample. Other columns are ignored, and empty input gives empty
    output.
    """
    target_counts, unwanted_counts = count_features(target_df, bits, text_col, unwanted)
    ratios = {
        "log_weight": log_ratios(
            target_counts, count_features(raw_df, bits, text_col)[0]
        ),
        "log_unwanted": unwanted_log_ratios(unwanted_counts, target_counts),
    }
    texts_df = raw_df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighted_df = materialize(add_log_weights(texts_df, ratios, bits).drop("text"))
    is_accepted = F.col("log_unwanted") <= F.log(F.lit(UNWANTED_ODDS))
    n_accepted, n_rows = weighted_df.agg(F.count_if(is_accepted), F.count("*")).first()

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + 0.5) / 2**52
    gumbel_score = F.col("log_weight") - F.log(-F.log(uniform))
    is_eligible = is_accepted & (F.col("n_features") > 0)
    return add_global_rank(
        weighted_df, [is_eligible.desc(), gumbel_score.desc(), F.asc("id")]
    ).select(
        F.col("id").alias(id_col),
        "n_features",
        "log_weight",
        (F.col("log_weight") / F.greatest("n_features", F.lit(1))).alias("score"),
        "rank",
        (is_eligible & (F.col("rank") <= round(k * n_accepted / max(n_rows, 1)))).alias(
            "kept"
        ),
        "log_unwanted",
    )


def _hash_features(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of each unigram and bigram. Case and punctuation matter."""
    words = Words(texts)
    text_indices = words.owners()
    starts_bigram = words.words_left() >= 2
    hashes = np.concatenate([words.hashes, words.grams(2)[starts_bigram]])
    return (hashes >> (64 - bits)).view(np.int64), np.concatenate(
        [text_indices, text_indices[starts_bigram]]
    )
