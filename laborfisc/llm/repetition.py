"""Text quality rules based on the fraction covered by repeated word n-grams and duplicate lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), except that the first occurrence of
a repeated n-gram also counts as covered, so the n-gram thresholds are twice the paper's. N-grams
and lines are compared by 64-bit rolling hashes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc.llm.arrays import HASH_BASE, concat_aranges, mix_hash64
from laborfisc.llm.frames import add_text_metrics
from laborfisc.llm.words import Words

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. A value equal to its threshold passes."""

    min_words: int = 20
    # Window size in words, and the maximum percentage of words covered by repeated windows.
    window_words: int = 8
    max_repeat_pct: int = 30
    # Maximum percentage of word characters covered by repeated n-grams, keyed by n-gram length.
    max_coverage_pct: Mapping[int, int] = field(
        default_factory=lambda: {
            3: 60,
            4: 45,
            5: 30,
            6: 28,
            7: 26,
            8: 24,
            9: 22,
            10: 20,
        }
    )
    max_dup_lines_pct: int = 30
    max_dup_line_chars_pct: int = 20
    # Maximum symbols per 100 words, and uppercase letters per 100 characters.
    max_symbols_pct: int = 10
    max_capitals_pct: int = 40


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Evaluate the rules on each full text. Words are case-sensitive and split on ASCII whitespace.

    Adds the counts `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_lines` (non-blank lines), `n_dup_lines` and `dup_line_chars` (duplicates of an earlier line),
    `n_repeat_words` and `dup_<n>gram_chars`. `base_failed` flags texts that are too short or have
    too many words in repeated windows, `failed_rules` is a comma-separated list of violated rules,
    and `kept` is true if all rules pass.

    Null or empty texts get zero counts and fail as too short. Rows are evaluated independently, so
    duplicate rows get the same result and empty input gives empty output. Other columns are
    preserved unless their names collide with the added ones.
    """
    metric_cols = (
        *("n_words", "word_chars", "n_symbols", "n_capitals", "n_repeat_words"),
        *("n_lines", "n_dup_lines", "dup_line_chars"),
        *(f"dup_{length}gram_chars" for length in rules.max_coverage_pct),
    )
    fields = dict.fromkeys(metric_cols, pa.int64())
    metrics_df = add_text_metrics(
        docs, text_col, fields, lambda texts: _compute_quality_metrics(texts, rules)
    )

    def exceeds_pct(count_col: str, total_col: str, limit_pct: int) -> Column:
        return 100 * F.col(count_col) > limit_pct * F.col(total_col)

    violations = {
        "too_short": F.col("n_words") < rules.min_words,
        "repeated_windows": exceeds_pct(
            "n_repeat_words", "n_words", rules.max_repeat_pct
        ),
        "repeated_lines": exceeds_pct("n_dup_lines", "n_lines", rules.max_dup_lines_pct)
        | exceeds_pct("dup_line_chars", "word_chars", rules.max_dup_line_chars_pct),
        **{
            f"repeated_{length}grams": exceeds_pct(
                f"dup_{length}gram_chars", "word_chars", limit
            )
            for length, limit in rules.max_coverage_pct.items()
        },
        "symbols": exceeds_pct("n_symbols", "n_words", rules.max_symbols_pct),
        "capitals": exceeds_pct("n_capitals", "word_chars", rules.max_capitals_pct),
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in violations.items())
    )
    base_failed = violations["too_short"] | violations["repeated_windows"]
    flagged_df = metrics_df.withColumns(
        {"base_failed": base_failed, "failed_rules": failed_rules}
    )
    return flagged_df.withColumn("kept", F.col("failed_rules") == "")


def _compute_quality_metrics(
    texts: list[bytes], rules: QualityRules
) -> dict[str, np.ndarray | list[int]]:
    words = Words(texts)
    text_indices = words.owners()
    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)
    continuation_counts = np.bincount(
        words.ends.searchsorted(continuation_offsets), minlength=len(text_indices)
    )
    word_chars = words.ends - words.starts - continuation_counts

    def sum_per_text(
        word_indices: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[word_indices], weights, len(texts)).astype(
            np.int64
        )

    line_starts, is_duplicate = _find_duplicate_lines(words, text_indices)
    line_chars = np.add.reduceat(word_chars, line_starts)
    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_text(slice(None), word_chars),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_capitals": [
            len(text) - len(text.translate(None, CAPITALS)) for text in texts
        ],
        "n_lines": sum_per_text(line_starts),
        "n_dup_lines": sum_per_text(line_starts[is_duplicate]),
        "dup_line_chars": sum_per_text(
            line_starts[is_duplicate], line_chars[is_duplicate]
        ),
    }
    lengths = {rules.window_words, *rules.max_coverage_pct}
    for length, starts in _find_repeated_ngrams(words, text_indices, max(lengths)):
        if length in lengths:
            # Clip each n-gram at the start of the next so overlapping words are counted once.
            span_lengths = np.minimum(np.diff(starts, append=len(text_indices)), length)
            covered = np.repeat(starts, span_lengths) + concat_aranges(span_lengths)
            metrics[f"dup_{length}gram_chars"] = sum_per_text(
                covered, word_chars[covered]
            )
            if length == rules.window_words:
                metrics["n_repeat_words"] = sum_per_text(covered)
    return metrics


def _find_repeated_ngrams(
    words: Words, text_indices: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 1 with the starting word indices of n-grams repeated within a text.

    Only a repeated n-gram can be the prefix of a longer one, so each pass extends fewer hashes.
    """
    words_left = words.words_left()
    starts = np.arange(len(text_indices))
    rolling_hashes = mix_hash64(text_indices)
    for length in range(1, max_length + 1):
        in_bounds = words_left[starts] >= length
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * HASH_BASE + words.hashes[starts + (length - 1)]
        )
        order = np.argsort(rolling_hashes)
        equal_pairs = np.flatnonzero(np.diff(rolling_hashes[order]) == 0)
        is_repeated = np.zeros(len(starts), bool)
        is_repeated[order[equal_pairs]] = is_repeated[order[equal_pairs + 1]] = True
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield length, starts


def _find_duplicate_lines(
    words: Words, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's first word index and whether it occurs earlier in its text."""
    newline_offsets = np.flatnonzero(words.data == ord("\n"))
    words_before = words.starts.searchsorted(newline_offsets)
    nonblank_lines = np.flatnonzero(np.diff(words_before))
    line_starts = words_before[nonblank_lines]
    keys = words.hash_ranges(
        newline_offsets[nonblank_lines] + 1, newline_offsets[nonblank_lines + 1]
    ) + mix_hash64(text_indices[line_starts])
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return line_starts, is_duplicate
