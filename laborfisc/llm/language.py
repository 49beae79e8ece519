"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased words, with a space
marking each word boundary. A text is assigned the language whose profile has the smallest
out-of-place distance to its own. Each n-gram is packed into one integer, 21 bits per code point.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.llm.arrays import find_sorted_indices, run_starts, run_length_encode
from laborfisc.llm.frames import add_text_metrics
from laborfisc.llm.words import iter_text_batches

UNDETERMINED = "und"
PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
MAX_LANGUAGES = 250

LanguageProfiles = Mapping[str, Sequence[int]]
NgramCounts = tuple[np.ndarray, np.ndarray]

_BLANK, _BITS = ord(" "), 21
_CHUNK_CHARS = 2**20
_EMPTY_COUNTS = (np.empty(0, np.int64), np.empty(0, np.int64))


def fit_language_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Return the `size` most frequent n-grams for each language, breaking ties by code point.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Counts are pre-aggregated within tasks, so a dominant language does not become a hot key. The
    profiles are serialized with every task that uses them, so more than `MAX_LANGUAGES` languages
    raises `JobError`.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("string").alias("text"),
    )
    counts = labelled.dropna().mapInArrow(
        _count_by_language, "lang string, gram long, n long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = (
        counts.withColumn("rank", rank).filter(F.col("rank") <= size).groupBy("lang")
    )
    ranked_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = dict(top_ngrams.agg(ranked_ngrams).take(MAX_LANGUAGES + 1))
    if len(profiles) > MAX_LANGUAGES:
        raise JobError(
            f"The column '{lang_col}' names more than {MAX_LANGUAGES} languages"
        )
    return profiles


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    size: int = TEXT_PROFILE_SIZE,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred` and `score`, which is 1 minus the normalized out-of-place distance.

    N-grams are counted over the full text, and the `size` most frequent are compared. A text that
    is null or has no letters gets 'und' with score 0, as does every text if there are no profiles.
    Ties are broken by language name. Rows are scored independently, so duplicates get the same
    result and empty input gives empty output. Existing `lang_pred` and `score` columns are
    overwritten; all others are preserved.
    """
    languages = sorted(profiles)
    penalty = max([size, *map(len, profiles.values())])
    vocab = np.unique(
        np.array([ngram for ngrams in profiles.values() for ngram in ngrams], np.int64)
    )
    # The last row represents all out-of-vocabulary n-grams.
    ranks = np.full(
        (len(vocab) + 1, len(languages)), 2 * penalty, np.min_scalar_type(2 * penalty)
    )
    for column, language in enumerate(languages):
        ranks[vocab.searchsorted(profiles[language]), column] = range(
            len(profiles[language])
        )
    text_ranks = np.arange(size)[:, None]
    is_letter = _build_letter_mask()

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams, counts = _derive_word_ngram_counts(_count_trigrams(text, is_letter))
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[
            np.sort(np.arange(len(ngrams)) - (counts << 32))[:size] & 0xFFFFFFFF
        ]
        rank_diffs = np.abs(
            ranks[find_sorted_indices(vocab, top_ngrams)]
            - text_ranks[: len(top_ngrams)]
        )
        distances = np.minimum(rank_diffs, penalty).sum(axis=0)
        best = distances.argmin()
        return languages[best], 1 - distances[best] / (penalty * len(top_ngrams))

    def predict_batch(texts: list[bytes]) -> dict[str, Sequence]:
        return dict(zip(("lang_pred", "score"), zip(*map(predict_language, texts))))

    return add_text_metrics(
        docs, text_col, {"lang_pred": pa.string(), "score": pa.float64()}, predict_batch
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_mask()
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            trigram_counts = _EMPTY_COUNTS
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                trigram_counts = _merge_counts(
                    trigram_counts, _count_trigrams(b" ".join(texts), is_letter)
                )
            ngrams, counts = _derive_word_ngram_counts(trigram_counts)
            labels = pa.repeat(language.as_py(), len(ngrams))
            yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask of Unicode letters, indexed by code point."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _count_trigrams(text: bytes, is_letter: np.ndarray) -> NgramCounts:
    """Count character trigrams in the lowercased text, replacing non-letters with spaces."""
    padded = f" {text.decode(errors='replace').lower()}  "
    counts = _EMPTY_COUNTS
    for start in range(0, len(padded) - 2, _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + 2].encode("utf-32-le")
        code_points = np.frombuffer(chunk, "<u4").astype(np.int64)
        code_points = (code_points - _BLANK) * is_letter.take(code_points) + _BLANK
        trigrams = (
            code_points[:-2] << 2 * _BITS | code_points[1:-1] << _BITS | code_points[2:]
        )
        trigrams.sort()
        counts = (
            _merge_counts(counts, run_length_encode(trigrams))
            if start
            else run_length_encode(trigrams)
        )
    return counts


def _derive_word_ngram_counts(trigram_counts: NgramCounts) -> NgramCounts:
    """Return counts in ascending n-gram order, deriving shorter n-grams from trigram prefixes."""
    trigrams, n_trigrams = trigram_counts
    bigrams, n_bigrams = _sum_sorted_counts(trigrams >> _BITS, n_trigrams)
    unigrams, n_unigrams = _sum_sorted_counts(bigrams >> _BITS, n_bigrams)
    middle_chars = trigrams >> _BITS & (2**_BITS - 1)
    blank_bigram = _BLANK << _BITS | _BLANK
    is_valid = np.concatenate(
        [unigrams != _BLANK, bigrams != blank_bigram, middle_chars != _BLANK]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    return (
        ngrams[is_valid],
        np.concatenate([n_unigrams, n_bigrams, n_trigrams])[is_valid],
    )


def _merge_counts(left: NgramCounts, right: NgramCounts) -> NgramCounts:
    ngrams = np.concatenate([left[0], right[0]])
    counts = np.concatenate([left[1], right[1]])
    order = np.argsort(ngrams, kind="stable")
    return _sum_sorted_counts(ngrams[order], counts[order])


def _sum_sorted_counts(ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    starts = run_starts(ngrams)
    return ngrams[starts], np.add.reduceat(counts, starts)
