"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from laborfisc.llm.arrays import HASH_BASE, concat_aranges, mix_hash64

WHITE_SPACE = b" \t\n\v\f\r"
# Equivalent word pattern for Spark regexes: a run of characters not in WHITE_SPACE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXT_BATCH_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield batches of whole UTF-8 texts to limit memory usage. Nulls become empty bytes."""
    batch, size = [], 0
    for text in texts.cast(pa.large_binary()):
        batch.append(text.as_py() or b"")
        size += len(batch[-1]) + 1
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class Words:
    """Word offsets and hashes for a batch of texts, in input order.

    `data` holds the newline-delimited texts, with text `i` starting at byte `offsets[i]`.
    Its words are the slice `bounds[i]:bounds[i + 1]` of `starts`, `ends` and `hashes`.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        if lower:
            joined = joined.lower()
        self.data = np.frombuffer(joined, np.uint8)
        self._limbs = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])

        word_byte_lookup = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(joined.translate(word_byte_lookup), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = self.starts.searchsorted(self.offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = self.hash_ranges(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading it in 8-byte limbs."""
        sizes = ends - starts
        hashes = mix_hash64(
            self._limb(starts, sizes) + sizes.astype(np.uint64) * HASH_BASE
        )
        long_idx = np.flatnonzero(sizes > 8)
        extra_limbs = (sizes[long_idx] - 1) >> 3
        range_idx = np.repeat(long_idx, extra_limbs)
        offsets = 8 * (concat_aranges(extra_limbs) + 1)
        limbs = self._limb(starts[range_idx] + offsets, sizes[range_idx] - offsets)
        np.add.at(hashes, range_idx, mix_hash64(limbs + mix_hash64(offsets)))
        return hashes

    def grams(self, length: int) -> np.ndarray:
        """Return the rolling hash of the n-gram starting at each word, ignoring text boundaries."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, length):
            ngram_hashes *= HASH_BASE
            ngram_hashes[:-offset] += self.hashes[offset:]
        return ngram_hashes

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def _limb(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._limbs[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
