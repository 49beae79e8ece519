"""Pack documents into training sequences, splitting only those that exceed the sequence length.

`tokenize_pieces` needs no shuffle. `pack_pieces` hash-partitions the pieces into pools of bounded
size and packs each pool by bin completion. Pools mix all sources evenly and are independent of the
input partitioning; each adds at most about one partially filled sequence.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborfisc.llm.bin_completion import pack_by_bin_completion
from laborfisc.llm.frames import (
    hash_partition_id,
    compute_num_partitions,
    unique_column_name,
)
from laborfisc.llm.token_ids import (
    ID_BYTES,
    Vocabulary,
    serialize_ids,
    encode,
    encode_by_word,
)
from laborfisc.llm.words import iter_text_batches

SEQUENCE_TOKENS = 4096
POOL_BYTES = 16 * 2**20
STEPS_PER_PIECE = 50

_ROW_OVERHEAD_BYTES = 200
_SLICE_BYTES = 2**20
_MIN_SEARCH_STEPS = 100_000


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents and pack their pieces into as few sequences as the search can find.

    Returns the columns of `tokenize_pieces` and `pack_pieces`. Null or empty text produces only the
    end token. Duplicate rows are each packed, and null ids are preserved. Pieces of equal length
    are assigned in id order. Other columns are ignored, and empty input returns an empty result.
    """
    pieces = tokenize_pieces(docs, vocabulary, capacity, id_col, text_col)
    return pack_pieces(pieces, compute_num_pools(docs, text_col), capacity, id_col)


def tokenize_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most `capacity` tokens.

    Each row has the document id, a 0-based `piece` index and `start`, its token offset in the
    document. `token_ids` holds its `length` token ids as little-endian unsigned 32-bit integers.
    """
    # Python workers reuse broadcast values across tasks, so the word cache persists too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.load(), {})
    )
    end_token = serialize_ids([vocabulary.end_id])
    piece_bytes = capacity * ID_BYTES
    by_word = vocabulary.by_word

    def encode_and_split(texts: list[bytes]) -> Iterator[list[bytes]]:
        tokenizer, word_cache = tokenizer_broadcast.value
        if by_word:
            encoded = encode_by_word(tokenizer, texts, word_cache)
        else:
            encoded = [encode(tokenizer, text) for text in texts]
        for ids in (ids + end_token for ids in encoded):
            yield [
                ids[start : start + piece_bytes]
                for start in range(0, len(ids), piece_bytes)
            ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"], _SLICE_BYTES):
                records = [
                    (row, *indexed_piece)
                    for row, pieces in enumerate(encode_and_split(texts), row_offset)
                    for indexed_piece in enumerate(pieces)
                ]
                row_offset += len(texts)
                rows, piece_idx, pieces = map(list, zip(*records))
                columns = [
                    batch["id"].take(rows),
                    pa.array(piece_idx, pa.int32()),
                    pieces,
                ]
                yield pa.record_batch(columns, names=["id", "piece", "token_ids"])

    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    schema = (
        StructType([texts.schema["id"]])
        .add("piece", "integer")
        .add("token_ids", "binary")
    )
    return texts.mapInArrow(tokenize_batches, schema).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("token_ids") / ID_BYTES).cast("long").alias("length"),
        "token_ids",
    )


def compute_num_pools(
    docs: DataFrame, text_col: str = "text", pool_bytes: int = POOL_BYTES
) -> int:
    """Return the number of pools needed for about `pool_bytes` of text per pool."""
    row_bytes = F.greatest(F.octet_length(text_col), F.lit(_ROW_OVERHEAD_BYTES))
    return compute_num_partitions(docs.agg(F.sum(row_bytes)).first()[0], pool_bytes)


def pack_pieces(
    pieces: DataFrame,
    n_pools: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with an id, a `piece` and a `length` up to `capacity`.

    All columns are shuffled once, so drop the token ids first if only the layout is needed.
    `steps_per_piece` only limits the search for a tighter packing than best-fit; all rows are packed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pool_col = unique_column_name(pieces, "pool")

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.drop_columns(pool_col)
        descending_order = pc.sort_indices(
            pool, [(id_col, "descending"), ("piece", "descending")]
        )
        lengths = pool["length"].to_pylist()
        rows_by_length = defaultdict(list)
        for row in descending_order.to_pylist():
            rows_by_length[lengths[row]].append(row)
        bins = pack_by_bin_completion(
            lengths, capacity, _MIN_SEARCH_STEPS + steps_per_piece * len(lengths)
        )
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_idx, sizes in enumerate(bins):
            offset = 0
            for size in sizes:
                row = rows_by_length[size].pop()
                sequence_ids[row], offsets[row] = (
                    bin_idx * n_pools + key[0].as_py(),
                    offset,
                )
                offset += size
        return pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    pools = pieces.withColumn(
        pool_col, hash_partition_id(n_pools, id_col, "piece")
    ).groupBy(pool_col)
    return pools.applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `token_ids` and piece `lengths` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )
