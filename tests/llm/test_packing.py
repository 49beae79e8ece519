"""Tests that packing preserves every token and bin completion improves on best-fit decreasing."""

import os
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from laborfisc.errors import JobError
from laborfisc.llm import jobs, packing, token_ids
from laborfisc.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from laborfisc.llm.token_ids import Vocabulary
from tests.compare import rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)


@pytest.fixture(scope="module")
def pieces_of():
    """Return a function that tokenizes a whole text and splits its IDs into byte-encoded pieces."""
    tokenizer = Tokenizer.from_file(jobs.load_word_vocabulary().file)

    def tokenize_and_split(text: str | None, capacity: int) -> list[bytes]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        chunks = [
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        ]
        return [struct.pack(f"<{len(chunk)}I", *chunk) for chunk in chunks]

    return tokenize_and_split


def gapless_sequences(pieces: list, capacity: int) -> dict:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and end <= capacity
    return sequences


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=10))
def test_bin_completion_is_optimal(sizes):
    bins = pack_by_bin_completion(sizes, 30, max_steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 30 for bin_items in bins
    )
    assert (
        bin_count_lower_bound(sizes, 30)
        <= len(bins)
        == brute_force.min_bin_count(sizes, 30)
    )


def test_bin_completion_recovers_perfect_packings_that_best_fit_misses():
    rng, n_suboptimal = random.Random(3), 0
    for _ in range(30):
        pairs = [(rng.randrange(38, 49), rng.randrange(25, 30)) for _ in range(8)]
        sizes = [size for pair in pairs for size in (*pair, 100 - sum(pair))]
        n_suboptimal += len(best_fit_decreasing(sizes, 100)) > 8
        assert len(pack_by_bin_completion(sizes, 100, max_steps=10**6)) == 8
    assert n_suboptimal > 20


@pytest.mark.parametrize("max_steps", [0, 50, 5000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    sizes = random.Random(4).choices(range(200, 500), k=400)
    bins = pack_by_bin_completion(sizes, 1000, max_steps)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 1000
    assert len(bins) <= len(best_fit_decreasing(sizes, 1000))


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 5000)
    tokenizer = jobs.load_word_vocabulary().load()
    cache = {}
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "the divider \x01 or a\x01",
        *(random_text(n, 200, 900) for n in range(9)),
    ]
    for text in map(str.encode, texts):
        ids = token_ids.encode(tokenizer, text)
        assert token_ids.encode_by_word(tokenizer, [text, b"", text], cache) == [
            ids,
            b"",
            ids,
        ]


def test_sequences_preserve_token_ids_of_edge_case_documents(spark, pieces_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "e ́ it 's ΟΔΟΣ <|endoftext|>x",
        random_text(1, 20_000),
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 3")).union(
        table(spark, COLUMNS, [(None,) * 5])
    )
    packed_df = packing.pack_documents(
        with_clashing_columns(docs), jobs.load_word_vocabulary(), capacity=64
    )
    pieces = packed_df.collect()

    expected = [
        (doc_id, piece_index, 64 * piece_index, len(ids) // 4, ids)
        for doc_id, text in [*enumerate(texts), (3, texts[3]), (None, None)]
        for piece_index, ids in enumerate(pieces_of(text, 64))
    ]
    assert sorted((tuple(piece[:5]) for piece in pieces), key=str) == sorted(
        expected, key=str
    )
    sequences = {
        sequence_id: b"".join(piece.token_ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in gapless_sequences(pieces, 64).items()
    }
    assert (
        dict(rows(packing.assemble_sequences(packed_df).drop("lengths"))) == sequences
    )


def test_multi_pool_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 40 AS length"
    )
    baseline, repartitioned = (
        packing.pack_pieces(pieces.repartition(n), 5, 100).collect() for n in (1, 7)
    )
    assert sorted(baseline) == sorted(repartitioned)
    assert (
        len(gapless_sequences(baseline, 100))
        <= sum(piece.length for piece in baseline) / 100 + 5
    )


def test_job_matches_tokenizer_ids_and_minimizes_sequence_count(
    spark, small_dir, pieces_of
):
    pieces = jobs.sequence_packing(spark, small_dir).collect()
    expected = {
        (doc.doc_id, piece_index): zlib.crc32(ids)
        for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
        for piece_index, ids in enumerate(pieces_of(doc.text, 4096))
    }
    assert {
        (piece.doc_id, piece.piece): piece.ids_crc32 for piece in pieces
    } == expected
    assert len(gapless_sequences(pieces, 4096)) == -(
        -sum(p.length for p in pieces) // 4096
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_documents(
            documents(spark, []), jobs.load_word_vocabulary()
        ).count()
        == 0
    )


def test_rejects_by_word_mode_when_tokenizer_encodes_whitespace(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(JobError, match="white space"):
        Vocabulary(tokenizer_path, 50256, by_word=True).load()
    pieces = packing.tokenize_pieces(
        documents(spark, ["a  b\n"]), Vocabulary(tokenizer_path, 50256)
    )
    ids = memoryview(pieces.first().token_ids).cast("I").tolist()
    assert (Tokenizer.from_file(tokenizer_path).decode(ids[:-1]), ids[-1]) == (
        "a  b\n",
        50256,
    )
