"""Task-local steps of the Jaccard join: shingling, prefix signatures and set intersections.

Uses the partitioned k-wise signatures of Wang et al., "Local Similarity Search for Unstructured
Text" (2016). A token here is the 64-bit hash of a shingle, and its level is
floor(log2(document frequency)).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from laborfisc.llm.arrays import (
    HASH_BASE,
    distinct,
    find_sorted_indices,
    concat_aranges,
    run_length_encode,
    mix_hash64,
)
from laborfisc.llm.words import Words, iter_text_batches

# Tokens in fewer than 32 texts are indexed singly, below 1,024 in pairs, and the rest in triples.
CLASS_LEVELS = np.array([5, 10])

_ARITIES = range(1, len(CLASS_LEVELS) + 2)
_TOKENS_PER_BLOCK = 2048


def shingle_sets(texts: pa.ChunkedArray, length: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens, with A-Z lowercased. A short text is one shingle."""
    token_sets = []
    for batch in iter_text_batches(texts):
        words = Words(batch, lower=True)
        lengths = np.minimum(words.counts, length).tolist()
        ngrams = {n: words.grams(n) for n in set(lengths)}
        for start, end, n in zip(
            words.bounds.tolist(), words.bounds[1:].tolist(), lengths
        ):
            token_sets.append(distinct(ngrams[n][start : end - max(n - 1, 0)]))
    return token_sets


def min_overlap(size: int, threshold: Fraction) -> int:
    """Return the minimum overlap needed for a match, which is also a matching set's minimum size."""
    return -(-size * threshold.numerator // threshold.denominator)


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return signatures such that any two sets meeting the threshold share at least one.

    Tokens must be ordered rarest first. Frequent tokens are combined only within a token partition,
    and the partition count grows with the set size, so the number of signatures stays linear. Both
    sets in a pair must use the smaller set's partitioning, so each set generates signatures for
    every size band that a smaller match could fall in.
    """
    required_overlap = min_overlap(len(tokens), threshold)
    size_bands = range(required_overlap.bit_length() - 1, len(tokens).bit_length())
    partition_counts = {
        _num_token_partitions(2**band, threshold) for band in size_bands
    }
    min_missing = len(tokens) - required_overlap + 1
    return distinct(
        np.concatenate(
            [
                _prefix_signatures(tokens, levels, min_missing, n)
                for n in partition_counts
            ]
        )
    )


def _num_token_partitions(size: int, threshold: Fraction) -> int:
    """Return how many partitions fit in a set's extended prefix; 0 means single-token signatures."""
    required_overlap = min_overlap(size, threshold)
    return min(
        max(1, (size - required_overlap) // 2),
        (required_overlap - 1) // sum(arity - 1 for arity in _ARITIES),
    )


def _prefix_signatures(
    tokens: np.ndarray, levels: np.ndarray, min_missing: int, n_partitions: int
) -> np.ndarray:
    """Return the hashed token combinations of the shortest sufficient prefix.

    A prefix is sufficient if a set matching none of its combinations must lack `min_missing` tokens.
    A set that shares no k-combination of a partition's n tokens lacks at least n - k + 1 of them.
    """
    arity = 1 + CLASS_LEVELS.searchsorted(levels, "right") * (n_partitions > 0)
    partition_ids = arity * n_partitions + (
        (tokens >> 16) % max(n_partitions, 1)
    ).astype(np.int64)
    partition_order = np.argsort(partition_ids, kind="stable")
    rank_in_partition = np.empty(len(tokens), np.int64)
    rank_in_partition[partition_order] = concat_aranges(
        run_length_encode(partition_ids[partition_order])[1]
    )
    prefix_length = (
        np.cumsum(rank_in_partition >= arity - 1).searchsorted(min_missing) + 1
    )

    prefix = partition_order[partition_order < prefix_length]
    tokens = tokens[prefix]
    rank_in_partition = rank_in_partition[prefix]
    arity = arity[prefix]
    prefix_levels = levels[prefix]
    signatures = []
    for k in _ARITIES:
        indices = np.flatnonzero((arity == k) & (prefix_levels > 0))
        keys = tokens[indices]
        for _ in range(k - 1 if len(indices) else 0):
            n_choices = rank_in_partition[indices]
            indices = np.repeat(indices, n_choices) - 1 - concat_aranges(n_choices)
            keys = mix_hash64(np.repeat(keys, n_choices)) * HASH_BASE + tokens[indices]
        signatures.append(keys)
    return np.concatenate(signatures)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size of each left set with each right set.

    Tokens are numbered in order of first appearance, and the indicator matrices are multiplied one
    token block at a time. Each block involves only the sets that contain its tokens, so unrelated
    sets add almost no cost.
    """
    vocabulary, first_seen = np.unique(np.concatenate(left), return_index=True)

    def group_by_block(
        token_sets: Sequence[np.ndarray],
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        indices = find_sorted_indices(vocabulary, np.concatenate(token_sets))
        rows = np.repeat(
            np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
        )[indices >= 0]
        blocks, columns = np.divmod(token_ids[indices[indices >= 0]], _TOKENS_PER_BLOCK)
        order = np.argsort(blocks, kind="stable")
        unique_blocks, sizes = run_length_encode(blocks[order])
        groups = np.split(order, np.cumsum(sizes))
        return {
            block: (rows[group], columns[group])
            for block, group in zip(unique_blocks.tolist(), groups)
        }

    def to_dense(
        rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        set_indices, sizes = run_length_encode(rows)
        matrix = np.zeros(
            (len(set_indices), min(_TOKENS_PER_BLOCK, len(vocabulary))), np.float32
        )
        matrix[np.repeat(np.arange(len(set_indices)), sizes), columns] = 1
        return set_indices, matrix

    token_ids = np.argsort(np.argsort(first_seen))
    counts = np.zeros((len(left), len(right)), np.int64)
    left_blocks = group_by_block(left)
    right_blocks = group_by_block(right)
    for block in left_blocks.keys() & right_blocks.keys():
        (rows, left_matrix), (columns, right_matrix) = to_dense(
            *left_blocks[block]
        ), to_dense(*right_blocks[block])
        counts[rows[:, None], columns] += (left_matrix @ right_matrix.T).astype(
            np.int64
        )
    return counts


def smallest_reachable(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component.

    Intended for small graphs, given as undirected edges (src[i], dst[i]).
    """
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
