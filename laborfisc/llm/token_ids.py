"""Encode texts as token ids, serialized as little-endian unsigned 32-bit integers."""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from laborfisc.errors import JobError
from laborfisc.llm.arrays import find_sorted_indices
from laborfisc.llm.words import Words

ID_BYTES = 4
# A worker's per-word token id cache is reset once it exceeds this size.
REMEMBERED_BYTES = 16 * 2**20

_WORDS_PER_BATCH = 500
_WORD_SEPARATOR = b" \x01 "


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` file and the end-of-document token id. No other special token is added.

    Use `by_word` with tokenizers that split on whitespace and discard it. Each distinct word is
    then tokenized once, which produces the same ids several times faster.
    """

    file: str
    end_id: int
    by_word: bool = False

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        sample_text = b" It's  two\twords,\n\nand 12 more. "
        if self.by_word and encode_by_word(tokenizer, [sample_text], {}) != [
            encode(tokenizer, sample_text)
        ]:
            raise JobError(
                f"The ids of {self.file} depend on the white space between words"
            )
        return tokenizer


def serialize_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    """Tokenize one UTF-8 text and return its serialized ids."""
    decoded = text.decode(errors="replace")
    return serialize_ids(
        tokenizer.encode_batch_fast([decoded], add_special_tokens=False)[0].ids
    )


def encode_by_word(
    tokenizer: Tokenizer, texts: list[bytes], cache: dict
) -> list[bytes]:
    """Encode each text by concatenating the cached token ids of its words.

    `cache` starts out empty and is updated in place. It holds the sorted `hashes` of the words seen
    so far and, in `places`, each word's index into `ids`.
    """
    if not cache or cache["ids"].nbytes > REMEMBERED_BYTES:
        empty_ids = pa.array([], pa.binary())
        cache.update(
            hashes=np.empty(0, np.uint64), places=np.empty(0, np.uint32), ids=empty_ids
        )
    words = Words(texts)
    hashes, inverse = np.unique(words.hashes, return_inverse=True)
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[inverse] = np.arange(len(inverse))

    is_new = find_sorted_indices(cache["hashes"], hashes) < 0
    data = words.data.tobytes()
    new_indices = word_indices[is_new]
    spans = zip(words.starts[new_indices].tolist(), words.ends[new_indices].tolist())
    new_ids = _encode_words(tokenizer, [data[start:end] for start, end in spans])
    insert_positions = cache["hashes"].searchsorted(hashes[is_new])
    cache.update(
        hashes=np.insert(cache["hashes"], insert_positions, hashes[is_new]),
        places=np.insert(
            cache["places"],
            insert_positions,
            len(cache["ids"]) + np.arange(len(new_indices)),
        ),
        ids=pa.concat_arrays([cache["ids"], pa.array(new_ids, pa.binary())]),
    )

    ids = cache["ids"].take(
        cache["places"][cache["hashes"].searchsorted(hashes)][inverse]
    )
    _, offsets, id_buffer = ids.buffers()
    bounds = np.frombuffer(offsets, np.int32)[words.bounds].tolist()
    return [id_buffer[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode words in batches, joined by a rare separator.

    Falls back to one call per word for a batch if the separator's ids occur inside a word.
    """
    separator_ids = encode(tokenizer, _WORD_SEPARATOR)
    encoded = []
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[start : start + _WORDS_PER_BATCH]
        parts = (
            encode(tokenizer, _WORD_SEPARATOR.join(batch)).split(separator_ids)
            if separator_ids
            else []
        )
        is_valid_split = len(parts) == len(batch) and not any(
            len(part) % ID_BYTES for part in parts
        )
        encoded += (
            parts if is_valid_split else [encode(tokenizer, word) for word in batch]
        )
    return encoded
