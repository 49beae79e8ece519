"""License scanning as an exact containment join between text blocks and notice templates.

Tokens are word bigrams. Blocks are twice as long as the longest template and overlap by half, so a
notice is fully contained in one block regardless of line wrapping. A block matches a template if it
contains enough of the template's tokens. The join orders tokens by corpus frequency and applies
the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008); none of these filters introduces false negatives.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.llm.arrays import distinct, find_sorted_indices, run_starts
from laborfisc.llm.frames import add_text_metrics
from laborfisc.llm.license_notices import PHRASES, TEMPLATES
from laborfisc.llm.words import Words
from laborfisc.sources.scratch import materialize

Notices = Sequence[tuple[str, str]]

# Words are runs of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_TOKENS = 200_000

_PHRASE_MATCH_TYPE = pa.struct({"word": pa.int64(), "label": pa.string()})
_BLOCK_TYPE = pa.struct({"word": pa.int64(), "tokens": pa.list_(pa.int32())})
_PREFILTER_BITS = 18


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find exact phrase matches, and blocks whose template containment is at least `threshold`.

    For each row, returns the id, `n_words`, `places` (0-based word offset and label of each phrase
    match), `matches` (block word offset, label, template index and containment), the sorted
    distinct `labels` of both, and `score`: 1 if a phrase matches, otherwise the highest
    containment, or 0 if nothing matches. Matching is case-insensitive for ASCII letters.

    Null or empty text has no words and no matches. Texts are never truncated. Each row is scored
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns an empty result.
    """
    template_words = [_tokenize_words([text.encode()]) for _, text in templates]
    bigram_sets = [distinct(words.grams(2)[:-1]) for words in template_words]
    if not 0 < threshold <= 1 or not bigram_sets or min(map(len, bigram_sets)) == 0:
        raise JobError(
            "A scan needs templates of two words or more, and a threshold up to 1"
        )
    if sum(map(len, bigram_sets)) > MAX_TEMPLATE_TOKENS:
        raise JobError(f"The templates have more than {MAX_TEMPLATE_TOKENS} word pairs")
    vocabulary = distinct(np.concatenate(bigram_sets))
    stride = max(len(words.hashes) for words in template_words)
    phrase_hashes = [
        (label, _tokenize_words([text.encode()]).hashes) for label, text in phrases
    ]

    def scan_batch(texts: list[bytes]) -> dict[str, Sequence]:
        words = _tokenize_words(texts)
        phrase_matches = _find_phrase_matches(words, phrase_hashes)
        blocks = _build_token_blocks(words, vocabulary, stride)
        return {"n_words": words.counts, "places": phrase_matches, "blocks": blocks}

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = {
        "n_words": pa.int64(),
        "places": pa.list_(_PHRASE_MATCH_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
    scanned = add_text_metrics(texts, "text", fields, scan_batch).drop("text")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    template_tokens = [
        (label, vocabulary.searchsorted(bigrams))
        for (label, _), bigrams in zip(templates, bigram_sets)
    ]
    min_containment = Fraction(threshold).limit_denominator(10**6)
    matches = _match_blocks_to_templates(
        scanned.select("row", F.inline("blocks")),
        template_tokens,
        len(vocabulary),
        min_containment,
    )
    match = F.struct("word", "label", "template", "containment")
    matches = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    results = scanned.join(matches, "row", "left")
    results = results.withColumn("matches", F.coalesce("matches", F.array()))
    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return results.select(
        F.col("id").alias(id_col),
        "n_words",
        "places",
        "matches",
        sorted_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def sorted_labels(labels: str | Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return F.sort_array(F.array_distinct(labels))


def _match_blocks_to_templates(
    blocks: DataFrame,
    templates: list[tuple[str, np.ndarray]],
    vocab_size: int,
    threshold: Fraction,
) -> DataFrame:
    """Return each matching (block, template) pair once. Blocks contain only template tokens."""
    frequencies = np.zeros(vocab_size, np.int64)
    for token, count in (
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    ):
        frequencies[token] = count
    ranks = np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)

    full_templates, prefixes = [], []
    for template_id, (label, tokens) in enumerate(templates):
        sorted_ranks, min_overlap = sorted(ranks[tokens].tolist()), math.ceil(
            len(tokens) * threshold
        )
        full_templates.append((template_id, label, sorted_ranks))
        prefixes += [
            (token, template_id, min_overlap)
            for token in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ]
    min_tokens = min(min_overlap for *_, min_overlap in prefixes)
    spark = blocks.sparkSession
    full_templates = spark.createDataFrame(
        full_templates, "template int, label string, wanted array<int>"
    )
    prefixes = spark.createDataFrame(prefixes, "token int, template int, needed int")

    rank_lookup = F.from_json(F.lit(str(ranks.tolist())), "array<int>")
    ranked_tokens = F.sort_array(
        F.transform("tokens", lambda token: rank_lookup[token])
    )
    # Length filter: drop blocks with fewer tokens than the smallest overlap any template requires.
    probes = blocks.filter(F.size("tokens") >= min_tokens).withColumn(
        "tokens", ranked_tokens
    )
    # Prefix filter: the rarest token shared by a matching pair appears in both prefixes.
    prefix = F.slice("tokens", 1, F.size("tokens") - min_tokens + 1)
    probes = probes.select("*", F.posexplode(prefix).alias("position", "token"))
    candidates = probes.join(F.broadcast(prefixes), "token")
    # Positional filter: enough tokens must remain from this position to reach the required overlap.
    candidates = candidates.filter("size(tokens) - position >= needed")

    verified = candidates.join(F.broadcast(full_templates), "template")
    verified = verified.withColumn("common", F.array_intersect("tokens", "wanted"))
    # A pair can join on several prefix tokens; deduplicate by keeping the rarest shared token.
    verified = verified.filter("size(common) >= needed AND token = array_min(common)")
    return verified.withColumn("containment", F.size("common") / F.size("wanted"))


def _tokenize_words(texts: list[bytes]) -> Words:
    return Words(texts, SEPARATORS, lower=True)


def _find_phrase_matches(
    words: Words, phrases: list[tuple[str, np.ndarray]]
) -> list[list[tuple[int, str]]]:
    """Return each text's phrase matches as a sorted list of (word offset, label)."""
    matches_by_doc = [[] for _ in words.counts]
    for label, phrase in phrases:
        candidate_starts = np.flatnonzero(words.hashes == phrase[0])
        starts, doc_idx = _filter_in_bounds_starts(words, candidate_starts, len(phrase))
        is_match = (
            words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase
        ).all(axis=1)
        for i, offset in zip(
            doc_idx[is_match], (starts - words.bounds[doc_idx])[is_match].tolist()
        ):
            matches_by_doc[i].append((offset, label))
    return [sorted(matches) for matches in matches_by_doc]


def _build_token_blocks(words: Words, vocabulary: np.ndarray, stride: int) -> pa.Array:
    """Return each text's blocks that contain template tokens, with the ids of those tokens."""
    bigrams = words.grams(2)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    starts = np.flatnonzero(
        prefilter[(bigrams >> (64 - _PREFILTER_BITS)).view(np.int64)]
    )
    starts, doc_idx = _filter_in_bounds_starts(
        words, starts[find_sorted_indices(vocabulary, bigrams[starts]) >= 0], 2
    )
    tokens = vocabulary.searchsorted(bigrams[starts])

    # A bigram belongs to the current block and the previous one. Keys pack (block start, token id).
    current_starts = starts - (starts - words.bounds[doc_idx]) % stride
    keys = current_starts << 32 | tokens
    keys = distinct(
        np.concatenate(
            [keys, keys[current_starts > words.bounds[doc_idx]] - (stride << 32)]
        )
    )
    key_offsets = run_starts(keys >> 32)
    block_starts, doc_idx = _filter_in_bounds_starts(words, keys[key_offsets] >> 32, 1)
    block_tokens = pa.ListArray.from_arrays(
        np.append(key_offsets, len(keys)), keys.astype(np.int32)
    )
    blocks = pa.StructArray.from_arrays(
        [block_starts - words.bounds[doc_idx], block_tokens], fields=list(_BLOCK_TYPE)
    )
    return pa.ListArray.from_arrays(block_starts.searchsorted(words.bounds), blocks)


def _filter_in_bounds_starts(
    words: Words, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets where `length` words fit within one text, and their text indices."""
    doc_idx = words.bounds.searchsorted(starts, "right") - 1
    in_bounds = starts + length <= words.bounds[doc_idx + 1]
    return starts[in_bounds], doc_idx[in_bounds]
