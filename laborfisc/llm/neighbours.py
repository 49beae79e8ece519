"""Approximate nearest neighbours by cosine similarity, using an LSH Forest (Bawa et al., 2005).

Each tree hashes vectors to long random-hyperplane signatures and keeps them sorted. A query
descends to its longest matching prefix, then ascends all trees in lockstep, one bit at a time. It
stops once a vector as close as its k-th neighbour would have been found with the target
probability. Recall therefore holds for any data, and well-separated neighbours cost less to find.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so
duplicate vectors do not cause skew. Every query block is searched against every shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from laborfisc.errors import JobError
from laborfisc.llm.arrays import distinct, concat_aranges, run_starts
from laborfisc.llm.frames import hash_partition_id, compute_num_partitions

HASH_BITS = 48
# Number of values a task holds per shard or block, counting each vector's components and hashes.
SHARD_VALUES = 3 * 2**20

_HASH_BATCH_SIZE = 1024
# Queries are batched to amortize the cost of each step. Very large shards use smaller batches.
_BATCH_QUERIES = 64
_BATCH_PAIRS = 2**21
_GATHER_BATCH_SIZE = 2**16
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. `recall` is the target probability of finding each true top-`k` neighbour."""

    k: int = 5
    recall: float = 0.97
    n_trees: int = 64
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, the id and `score`.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id. A
    query never matches its own id, and returns all candidates if there are at most `k`.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite value. Only vectors of the same dimension are compared. Duplicate rows count once.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if (
        config.k < 1
        or not 0 < config.recall <= 1
        or not 0 < config.n_trees < 2 ** (63 - HASH_BITS)
    ):
        raise JobError(
            "A search needs a positive k and number of trees, and a recall up to 1"
        )

    def prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
        vector = F.col(vector_col).cast("array<double>").alias("vector")
        df = df.select(F.col(id_col).cast("long").alias("id"), vector).dropna()
        df = df.withColumn("width", F.size("vector"))
        n_values = df.agg(F.sum(F.col("width") + config.n_trees)).first()[0]
        is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
        df = df.where(is_finite & F.exists("vector", lambda value: value != 0))
        return df, compute_num_partitions(n_values, shard_values)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        replica_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
        df = df.withColumn(
            partition_col, hash_partition_id(n_partitions, "id")
        ).withColumn(replica_col, replica_id)
        return df.groupBy("width", "shard", "block")

    (vectors, n_shards), (queries, n_blocks) = prepare_vectors(
        vectors
    ), prepare_vectors(queries)
    shards = partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
    blocks = partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    candidates = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, config),
        from_arrow_schema(_NEIGHBOURS_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_k = candidates.withColumn("rank", rank).where(F.col("rank") <= config.k)
    return top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")


class LSHForest:
    """LSH index for one shard. Signatures are prefixed by tree index to share one sorted array."""

    def __init__(self, vectors: np.ndarray, config: SearchConfig):
        self._search = config
        self._vectors = vectors
        self._norms = _norms(vectors)
        shape = (vectors.shape[1], config.n_trees * HASH_BITS)
        self._planes = np.random.default_rng(config.seed).standard_normal(
            shape, np.float32
        )
        signatures = self.hash_strings(vectors).ravel()
        order = np.argsort(signatures)
        self._strings = signatures[order]
        self._rows = (order // config.n_trees).astype(np.int32)

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute one hash signature per vector and tree."""
        hash_bytes = np.zeros((len(vectors), self._search.n_trees, 8), np.uint8)
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            signs = np.packbits(
                vectors[batch].astype(np.float32) @ self._planes > 0, axis=1
            )
            hash_bytes[batch, :, : HASH_BITS // 8] = signs.reshape(
                len(signs), -1, HASH_BITS // 8
            )
        return (
            hash_bytes.view("<i8")[:, :, 0]
            | np.arange(self._search.n_trees) << HASH_BITS
        )

    def nearest(
        self, queries: np.ndarray, signatures: np.ndarray, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top pairs and their scores, excluding pairs already in `seen`.

        `seen` is a (rows, queries) mask, updated in place as pairs are scored or pruned. A pair is
        a flat index into that mask, which for a single query equals the row index.
        """
        queries, signatures = np.atleast_2d(queries, signatures)
        batch = _QueryBatch(queries, self._vectors, self._norms, seen, self._search.k)
        ranges = np.stack([self._strings.searchsorted(signatures)] * 2)
        min_xor = (self._beside(ranges) ^ signatures).min(axis=(0, 2))

        converged = np.zeros(len(queries), bool)
        for depth in range(HASH_BITS, -1, -1):
            suffix_bits = HASH_BITS - depth
            # A query becomes active at the depth of its longest matching prefix.
            active = np.flatnonzero(~converged & (min_xor >> suffix_bits == 0))
            if not len(active):
                continue
            low, high = prev_ranges = ranges[:, active]
            new_low, new_high = ranges[:, active] = self._widened(
                prev_ranges, signatures[active], suffix_bits
            )
            starts = np.hstack([new_low, high])
            ends = np.hstack([low, new_high])
            for rows, query_idx in self._rows_between(active, starts, ends):
                batch.meet(rows * len(queries) + query_idx)
            miss_probability = self._chance_to_miss(batch.scores[active, -1], depth)
            converged[active] = miss_probability < 1 - self._search.recall
        filled = np.isfinite(batch.scores)
        return batch.pairs[filled], batch.scores[filled]

    def _beside(self, ranges: np.ndarray) -> np.ndarray:
        """Return the signatures immediately before and after each range."""
        return self._strings.take([ranges[0] - 1, ranges[1]], mode="clip")

    def _widened(
        self, ranges: np.ndarray, signatures: np.ndarray, suffix_bits: int
    ) -> np.ndarray:
        """Expand the ranges to entries matching `signatures` in all but the last `suffix_bits`."""
        prefixes = signatures >> suffix_bits
        # Most bounds are unchanged. Look up the rest in sorted order for cache locality.
        changed = np.flatnonzero(self._beside(ranges) >> suffix_bits == prefixes)
        bounds = np.take([prefixes, prefixes + 1], changed) << suffix_bits
        expanded = ranges.copy()
        order = np.argsort(bounds)
        expanded.put(changed[order], self._strings.searchsorted(bounds[order]))
        return expanded

    def _rows_between(
        self, query_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, query indices) for the rows in each query's ranges."""
        non_empty = np.nonzero(ends > starts)
        query_idx, starts, sizes = (
            query_idx[non_empty[0]],
            starts[non_empty],
            (ends - starts)[non_empty],
        )
        batch_bounds = [*run_starts(np.cumsum(sizes) // _GATHER_BATCH_SIZE), len(sizes)]
        for batch in map(slice, batch_bounds, batch_bounds[1:]):
            positions = np.repeat(starts[batch], sizes[batch]) + concat_aranges(
                sizes[batch]
            )
            yield self._rows.take(positions), np.repeat(query_idx[batch], sizes[batch])

    def _chance_to_miss(self, cosine: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability that a vector at `cosine` shares no tree's `depth`-bit prefix."""
        collision_probability = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return (1 - collision_probability**depth) ** self._search.n_trees


class _QueryBatch:
    """A batch of queries with the running top `k` pairs for each. Empty slots score -inf."""

    def __init__(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        norms: np.ndarray,
        seen: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._query_norms = _norms(queries)
        self._vectors, self._norms = vectors, norms
        self._seen = seen.reshape(len(vectors), len(queries))
        self._visits = np.zeros(len(vectors), np.int32)
        shape = (len(queries), min(k, len(vectors)))
        self.pairs = np.zeros(shape, np.int64)
        self.scores = np.full(shape, -np.inf)

    def meet(self, pairs: np.ndarray) -> None:
        """Score the unseen candidate pairs that survive pruning and update the top `k`."""
        pairs = distinct(pairs.compress(~self._seen.take(pairs)))
        visited_rows = distinct(pairs // len(self._queries))
        self._visits[visited_rows] += 1
        # A row visited by a second query is likely to be a candidate for others too.
        self._screen(visited_rows[self._visits[visited_rows] == 2])
        pairs = pairs.compress(~self._seen.take(pairs))
        if not len(pairs):
            return
        self._seen.put(pairs, True)
        rows, query_idx = np.divmod(pairs, len(self._queries))
        scores = self._cosines(rows, query_idx)
        meets_cutoff = scores >= self.scores[query_idx, -1]
        changed = distinct(query_idx[meets_cutoff])
        k = self.scores.shape[1]
        self.pairs[changed], self.scores[changed] = _select_top_k(
            np.append(np.repeat(changed, k), query_idx[meets_cutoff]),
            np.append(self.pairs[changed], pairs[meets_cutoff]),
            np.append(self.scores[changed], scores[meets_cutoff]),
            k,
        )

    def _cosines(self, rows: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        dot_products = [
            np.einsum(
                "ij,ij->i", self._vectors[rows[batch]], self._queries[query_idx[batch]]
            )
            for batch in _batch_slices(
                len(rows), _GATHER_BATCH_SIZE // self._queries.shape[1]
            )
        ]
        return np.concatenate(dot_products) / (
            self._norms[rows] * self._query_norms[query_idx]
        )

    def _screen(self, rows: np.ndarray) -> None:
        """Prune rows by marking them seen for each query that already has `k` closer neighbours.

        One matrix product is far cheaper than gathering each row per query. It is not used for
        scoring, because its rounding depends on row position and would break ties arbitrarily.
        """
        # Exceeds the rounding difference between any two summation orders of the same products.
        tolerance = 8 * self._queries.shape[1] * np.finfo(float).eps
        thresholds = (self.scores[:, -1] - tolerance) * self._query_norms
        for batch in _batch_slices(
            len(rows), _GATHER_BATCH_SIZE // max(self._queries.shape)
        ):
            dot_products = self._vectors[rows[batch]] @ self._queries.T
            self._seen[rows[batch]] |= dot_products < np.outer(
                self._norms[rows[batch]], thresholds
            )


def _search_shard(shard: pa.Table, block: pa.Table, config: SearchConfig) -> pa.Table:
    if not len(shard) or not len(block):
        return _NEIGHBOURS_SCHEMA.empty_table()
    (ids, vectors), (query_ids, queries) = _to_scaled_matrix(shard), _to_scaled_matrix(
        block
    )
    forest = LSHForest(vectors, config)
    signatures = forest.hash_strings(queries)
    results = []
    for batch in _batch_slices(
        len(queries), min(_BATCH_QUERIES, _BATCH_PAIRS // len(ids))
    ):
        self_matches = ids[:, None] == query_ids[batch]
        pairs, scores = forest.nearest(
            queries[batch], signatures[batch], seen=self_matches
        )
        rows, query_idx = np.unravel_index(pairs, self_matches.shape)
        results.append((query_ids[batch][query_idx], ids[rows], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOURS_SCHEMA
    )


def _to_scaled_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and their vectors. Exact power-of-two scaling prevents overflow."""
    ids, first_idx = np.unique(table["id"].to_numpy(), return_index=True)
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)[first_idx]
    )
    return ids, np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    batch_size = max(1, batch_size)
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _select_top_k(
    query_idx: np.ndarray, pairs: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` pairs and scores, one row per query. Each needs at least `k` pairs."""
    order = np.lexsort((pairs, -scores, query_idx))
    top_k_idx = order[run_starts(query_idx[order])[:, None] + np.arange(k)]
    return pairs[top_k_idx], scores[top_k_idx]
