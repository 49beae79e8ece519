"""An exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

1. Identical texts are deduplicated, and the distinct texts are hash-partitioned into chunks of
   bounded size.
2. Shingle counts are pre-aggregated per chunk, summed into corpus frequencies and returned to the
   chunks. However common a shingle is, it is shuffled only once per chunk.
3. Each text's shingles are sorted rarest first, and signatures are generated from a prefix: rare
   shingles individually, frequent ones in pairs or triples. A text whose prefix contains only
   shingles unique to it has no match.
4. Texts of equal size that differ only in their unique shingles share a template, like a page with
   changing session ids. They have the same matches, so only one representative is compared.
5. Representatives are assigned to blocks of bounded size, with similar texts together. A tile is a
   pair of blocks, and a text is replicated to a tile only if it shares a signature with the other
   block. Every candidate pair therefore occurs in exactly one tile, and a large cluster of near
   duplicates is spread over many.
6. Each tile verifies its candidates and emits link counts and a spanning forest, never the pairs.
7. The forests are merged into connected components, which are propagated from templates to texts
   to documents.

Shingles are compared by 64-bit hashes, and whole texts and templates by SHA-256.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from laborfisc.errors import JobError
from laborfisc.llm import shingles
from laborfisc.llm.arrays import run_length_encode, mix_hash64
from laborfisc.llm.components import connected_components
from laborfisc.llm.frames import hash_partition_id, compute_num_partitions
from laborfisc.operators.joins import (
    broadcast_if_small,
    join_skew_aware,
    materialize_for_join,
)
from laborfisc.sources.scratch import materialize

CHUNK_BYTES = 4 * 2**20
BLOCK_TOKENS = 2**18

# Minimum size counted per text, so that chunks and blocks of short texts are also bounded.
_ROW_OVERHEAD_BYTES = 200
_ROW_OVERHEAD_TOKENS = 1024
_DEDUP_CACHE_SIZE = 500_000

_COUNTS_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_LEVELS_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "bucket": pa.int64(), "levels": pa.binary()}
)
_SETS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "template": pa.binary(),
        "anchor": pa.int64(),
        "tokens": pa.binary(),
        "signatures": pa.list_(pa.int64()),
    }
)
_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns, for each row, the id, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (the number of other documents directly linked to it). Words are split
    on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.

    Texts that are null or have no words are never linked, and long texts are not truncated. Rows
    with a null id are dropped. Duplicate rows count as one document, but each is returned. Other
    columns are ignored, and empty input gives empty output. `chunk_bytes` and `block_tokens`
    control task size and do not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise JobError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed_docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    doc_digests = materialize(
        hashed_docs.select("id", "digest", F.octet_length("text").alias("n_bytes"))
    )
    n_bytes = doc_digests.agg(
        F.sum(F.greatest("n_bytes", F.lit(_ROW_OVERHEAD_BYTES)))
    ).first()[0]
    n_chunks = compute_num_partitions(n_bytes, chunk_bytes)
    sets = materialize(
        _compute_set_signatures(hashed_docs.drop("id"), n_chunks, shingle_words, ratio)
    )

    texts = doc_digests.groupBy("digest").agg(
        F.min("id").alias("node"),
        F.count_distinct("id").alias("copies"),
        F.count("*").alias("n_rows"),
    )
    texts = materialize(texts.join(sets.drop("tokens", "signatures"), "digest"))
    slots = materialize(
        _assign_block_slots(_select_template_representatives(texts), block_tokens)
    )
    tiles = _tiles(slots, sets).groupBy("first", "second")
    links = tiles.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, ratio),
        from_arrow_schema(_LINKS_SCHEMA),
    )
    texts = _resolve_text_components(texts, slots, materialize(links), ratio)
    return _expand_to_documents(doc_digests, materialize(texts)).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the row with the smallest id in each component found by `jaccard_join`.

    All columns are preserved. Rows with a null id, null text or no words match nothing and are
    kept. Duplicate rows with the same non-null id are reduced to one.
    """
    components = jaccard_join(docs, id_col=id_col, **options).groupBy(
        F.col(id_col).alias("id")
    )
    components = components.agg(
        F.min("component_id").alias("root"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(components.where("root != id OR n_rows > 1"))

    def select_ids(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df.select(F.col("id").alias(id_col)))

    duplicate_roots = docs.join(
        select_ids(duplicates.where("root = id")), id_col, "left_semi"
    )
    deduped = docs.join(select_ids(duplicates), id_col, "left_anti").union(
        duplicate_roots.dropDuplicates([id_col])
    )
    return deduped.select(*(f"`{name}`" for name in docs.columns))


def _compute_set_signatures(
    texts: DataFrame, n_chunks: int, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Compute each distinct text's set size and, if it can match, shared tokens and signatures."""
    chunks = texts.mapInArrow(_deduplicate_batches, texts.schema)
    chunks = chunks.withColumn("chunk", hash_partition_id(n_chunks, "digest")).groupBy(
        "chunk"
    )
    counts = chunks.applyInArrow(
        lambda chunk: _count_tokens(chunk, n_chunks, shingle_words),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    levels = counts.groupBy("bucket").applyInArrow(
        _sum_counts, from_arrow_schema(_LEVELS_SCHEMA)
    )
    return chunks.cogroup(levels.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_levels: _compute_chunk_signatures(
            chunk, chunk_levels, n_chunks, shingle_words, ratio
        ),
        from_arrow_schema(_SETS_SCHEMA),
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate before the shuffle, so that each task emits a frequent text roughly once."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _DEDUP_CACHE_SIZE:
            seen.clear()
        for start in range(0, len(batch), 1000):
            yield _filter_unseen(batch.slice(start, 1000), seen)


def _filter_unseen(
    texts: pa.Table | pa.RecordBatch, seen: set[bytes]
) -> pa.Table | pa.RecordBatch:
    is_new = np.zeros(len(texts), bool)
    for idx, digest in enumerate(texts["digest"].to_pylist()):
        is_new[idx] = digest not in seen
        seen.add(digest)
    return texts.filter(is_new)


def _compute_frequency_keys(sets: list[np.ndarray], n_buckets: int) -> np.ndarray:
    """Key tokens by bucket and low 32 bits. Collisions inflate counts equally for all texts."""
    tokens = np.concatenate(sets)
    return ((tokens >> 32) * np.uint64(n_buckets) >> 32 << 32) | (tokens & 0xFFFFFFFF)


def _count_tokens(chunk: pa.Table, n_buckets: int, shingle_words: int) -> pa.Table:
    """Return one row per bucket with the chunk's distinct keys and their document frequencies."""
    sets = shingles.shingle_sets(_filter_unseen(chunk, set())["text"], shingle_words)
    keys, counts = run_length_encode(np.sort(_compute_frequency_keys(sets, n_buckets)))
    buckets, sizes = run_length_encode(keys >> 32)
    columns = {
        "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
        "bucket": buckets.astype(np.int64),
        "keys": _pack_binary(keys.astype("<u4"), sizes),
        "counts": _pack_binary(counts.astype("<u4"), sizes),
    }
    return pa.table(columns, _COUNTS_SCHEMA)


def _sum_counts(bucket: pa.Table) -> pa.Table:
    """Return the level (floored log2 corpus frequency) of each chunk's keys, in input order."""
    key_indices = np.unique(_unpack_binary(bucket["keys"], "<u4"), return_inverse=True)[
        1
    ]
    totals = np.bincount(key_indices, _unpack_binary(bucket["counts"], "<u4"))
    sizes = pc.binary_length(bucket["keys"]).to_numpy() // 4
    levels = _pack_binary(np.log2(totals).astype(np.uint8)[key_indices], sizes)
    return pa.table([bucket["chunk"], bucket["bucket"], levels], schema=_LEVELS_SCHEMA)


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack `sizes[i]` values into each binary cell, without creating a Python object per cell."""
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_binary(cells: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Concatenate the binary cells and decode them as a single array of `dtype`."""
    list_array = pa.ListArray.from_arrays([0, len(cells)], cells.combine_chunks())
    return np.frombuffer(
        pc.binary_join(list_array, pa.scalar(b"", cells.type))[0].as_py(), dtype
    )


def _compute_chunk_signatures(
    chunk: pa.Table,
    chunk_levels: pa.Table,
    n_buckets: int,
    shingle_words: int,
    ratio: Fraction,
) -> pa.Table:
    texts = _filter_unseen(chunk, set())
    sets = shingles.shingle_sets(texts["text"], shingle_words)
    key_indices = np.unique(
        _compute_frequency_keys(sets, n_buckets), return_inverse=True
    )[1]
    key_levels = _unpack_binary(chunk_levels.sort_by("bucket")["levels"], "u1")
    levels_per_text = np.split(
        key_levels[key_indices], np.cumsum([len(tokens) for tokens in sets])
    )

    rows = []
    for digest, tokens, levels in zip(
        texts["digest"].to_pylist(), sets, levels_per_text
    ):
        row = {
            "digest": digest,
            "n_shingles": len(tokens),
            "n_shared": np.count_nonzero(levels),
        }
        if row["n_shared"] >= shingles.min_overlap(len(tokens), ratio) > 0:
            row["tokens"] = tokens[levels > 0].tobytes()
            row["template"] = hashlib.sha256(
                len(tokens).to_bytes(8) + row["tokens"]
            ).digest()
            frequency_order = np.argsort(levels, kind="stable")
            tokens, levels = tokens[frequency_order], levels[frequency_order]
            row["signatures"] = shingles.compute_signatures(tokens, levels, ratio).view(
                np.int64
            )
            # Near duplicates usually share this MinHash, which excludes edits and boilerplate.
            quarter = len(tokens) // 4
            row["anchor"] = int(
                mix_hash64(tokens[quarter : len(tokens) - quarter]).min() >> 1
            )
        rows.append(row)
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def _select_template_representatives(texts: DataFrame) -> DataFrame:
    """Return each template's lowest-id text, with its text count `n` and total `copies`."""
    representative = F.min(F.struct("node", "digest", "n_shingles", "anchor")).alias(
        "first"
    )
    templates = texts.where("template IS NOT NULL").groupBy("template")
    templates = templates.agg(
        representative, F.sum("copies").alias("copies"), F.count("*").alias("n")
    )
    return templates.select("template", "first.*", "copies", "n")


def _assign_block_slots(texts: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each text a block and a slot within it, splitting skewed anchors across blocks.

    A slot is one bit (`seat`) of a 64-bit word (`bench`), so sets of slots combine as bitmasks.
    """
    total_tokens = F.sum(F.greatest("n_shingles", F.lit(_ROW_OVERHEAD_TOKENS)))
    splits = texts.groupBy("anchor").agg(
        F.ceil(total_tokens / block_tokens).alias("n_blocks")
    )
    texts = texts.join(
        materialize_for_join(splits.where("n_blocks > 1")), "anchor", "left"
    )
    block = F.xxhash64(
        "anchor", hash_partition_id(F.coalesce("n_blocks", F.lit(1)), "node")
    )
    slot_idx = F.row_number().over(Window.partitionBy("block").orderBy("digest")) - 1
    assigned = texts.withColumn("block", block).withColumn("place", slot_idx)
    slot_cols = {
        "bench": F.shiftright("place", 6),
        "seat": F.expr("shiftleft(1L, place % 64)"),
    }
    return assigned.withColumns(slot_cols).drop("anchor", "n_blocks", "place")


def _tiles(seats: DataFrame, sets: DataFrame) -> DataFrame:
    """Emit each text once per block, including its own, where another text shares a signature."""
    signatures = sets.where("anchor IS NOT NULL").select(
        "digest", "tokens", "signatures"
    )
    slot_signatures = seats.join(signatures, "digest")
    index = slot_signatures.select(
        "block", "bench", "seat", F.explode("signatures").alias("signature")
    )
    index = index.groupBy("signature", "block", "bench").agg(
        F.bit_or("seat").alias("seats")
    )
    signature_counts = index.groupBy("signature", F.col("block").alias("other"))
    signature_counts = signature_counts.agg(
        F.sum(F.bit_count("seats")).alias("n_holders")
    )
    matches = index.join(signature_counts, "signature").where(
        "other != block OR n_holders > 1"
    )
    matches = matches.groupBy("block", "bench", "other").agg(
        F.bit_or("seats").alias("seats")
    )
    candidates = seats.join(matches, ["block", "bench"]).where("(seats & seat) != 0")
    tile_cols = {
        "first": F.least("block", "other"),
        "second": F.greatest("block", "other"),
    }
    candidates = candidates.join(signatures, "digest").withColumns(tile_cols)
    return candidates.select(
        *tile_cols, "block", "node", "copies", "n_shingles", "tokens", "signatures"
    )


def _verify_candidate_pairs(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Verify a tile's candidates and return each linked text's tile-local root and link count."""
    tile = tile.sort_by("node")
    nodes, copies, sizes, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "n_shingles", "block")
    )
    left_block = tile["first"][0].as_py()
    right_block = tile["second"][0].as_py()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)

    signatures = [cell.values.to_numpy() for cell in tile["signatures"]]
    candidates = (
        shingles.intersection_sizes(
            [signatures[i] for i in left], [signatures[i] for i in right]
        )
        > 0
    )
    if left_block == right_block:
        candidates = np.triu(candidates, 1)
    tokens = [np.frombuffer(cell, np.uint64) for cell in tile["tokens"].to_pylist()]
    overlap = shingles.intersection_sizes(
        [tokens[i] for i in left], [tokens[i] for i in right]
    )[candidates]
    rows, columns = candidates.nonzero()
    src, dst = left[rows], right[columns]
    is_match = (
        overlap * ratio.denominator
        >= (sizes[src] + sizes[dst] - overlap) * ratio.numerator
    )
    src, dst = src[is_match], dst[is_match]

    n_links = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(tile))
    roots = nodes[shingles.smallest_reachable(len(tile), src, dst)]
    linked = n_links > 0
    return pa.table(
        [nodes[linked], roots[linked], n_links[linked].astype(np.int64)],
        schema=_LINKS_SCHEMA,
    )


def _resolve_text_components(
    texts: DataFrame, templates: DataFrame, links: DataFrame, ratio: Fraction
) -> DataFrame:
    """Resolve each text's component and count its links within and outside its template.

    Texts that share a template may not be similar enough to link directly. Any link outside the
    template still puts them in the same component.
    """
    roots = connected_components(links.select("node", "root"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_outside"))
    templates = templates.join(link_counts, "node", "left").join(roots, "node", "left")
    templates = templates.selectExpr(
        "template",
        "n",
        "n_outside",
        "copies AS n_within",
        "coalesce(root, node) AS root",
    )
    templated_texts = join_skew_aware(
        texts.where("template IS NOT NULL"), templates, ["template"]
    )

    overlap = F.col("n_shared")
    union_size = 2 * F.col("n_shingles") - F.col("n_shared")
    is_match = F.col("template").isNotNull() & (
        overlap * ratio.denominator >= union_size * ratio.numerator
    )
    n_within = F.when(is_match, F.col("n_within")).otherwise(F.col("copies"))
    root = F.when(is_match | F.col("n_outside").isNotNull(), F.col("root")).otherwise(
        F.col("node")
    )
    return templated_texts.unionByName(
        texts.where("template IS NULL"), allowMissingColumns=True
    ).select(
        *("digest", "node", "n_rows", "n_shingles"),
        root.alias("root"),
        (n_within - 1 + F.zeroifnull("n_outside")).alias("n_links"),
    )


def _expand_to_documents(doc_digests: DataFrame, texts: DataFrame) -> DataFrame:
    """Expand per-text results to documents, joining only duplicated texts and salting hot keys."""
    duplicate_texts = (
        texts.where("n_rows > 1").drop("node").withColumnRenamed("n_rows", "n")
    )
    duplicate_docs = join_skew_aware(
        doc_digests.select("id", "digest"), duplicate_texts, ["digest"]
    )
    unique_docs = (
        texts.where("n_rows = 1").drop("n_rows").withColumnRenamed("node", "id")
    )
    has_words = F.col("n_shingles") > 0
    return unique_docs.unionByName(duplicate_docs).select(
        "id",
        "n_shingles",
        F.when(has_words, F.col("root")).otherwise(F.col("id")).alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )
