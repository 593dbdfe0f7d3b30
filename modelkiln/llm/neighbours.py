"""Nearest-neighbour search by inner product, using multi-index hashing over learned binary codes.

A vector's code is the signs of its coordinates under rotations learned by iterative quantization
(Gong and Lazebnik, 2011), so the Hamming distance of two codes estimates their angle. Codes are
split into m substrings, each with its own hash table. A code within radius r of the query is within
about r / m of it in at least one substring, so probing each table to that radius retrieves every
such code (Norouzi, Punjani and Fleet, 2012). Candidates are reranked using the original vectors.

Each query expands its radius until it is well past the angle of its k-th best result. The index is
split into shards and the queries into blocks, both of bounded size; each task handles one pair.
Every block needs a copy of all shards, so blocks are only as small as needed to use all cores.

Shards are searched in batches of increasing size. Each query carries its current k-th best score
into the next batch as a score threshold (the ``floor`` column), which narrows the search radius and
filters out lower-scoring rows. A query therefore emits a small multiple of k rows per batch rather
than k rows per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkiln.frames import compute_num_partitions
from modelkiln.llm.staging import never_broadcast, write_to_staging

_SUBSTRING_BITS = 16
_QUANTIZATION_STEPS = 20
_MIN_QUERIES_PER_BLOCK = 256
_SHARD_BATCH_GROWTH_FACTOR = 4
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id array<bigint>, score array<double>"


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for building and searching the index.

    Codes consist of ``n_substrings`` 16-bit substrings. The rotations are fitted on at most
    ``sample_rows`` vectors, but every vector is indexed. The final search radius is ``margin``
    standard deviations above the expected Hamming distance of the k-th best result; 2 gives a
    recall of about 0.99. Each task searches about ``shard_rows`` vectors for up to about
    ``block_queries`` queries. The block size does not affect the results.
    """

    n_substrings: int = 8
    sample_rows: int = 10_000
    margin: float = 2.0
    shard_rows: int = 32_768
    block_queries: int = 16_384
    seed: int = 42


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_projection(sample: np.ndarray, n_bits: int, seed: int) -> np.ndarray:
    """Fit rotations by iterative quantization and concatenate them into ``n_bits`` columns.

    The vectors are not centred, since that would change their angles.
    """
    rng = np.random.default_rng(seed)
    dim = sample.shape[1]
    unit_vectors = _l2_normalize(sample)
    rotations = []
    for first_bit in range(0, n_bits, dim):
        rotation = np.linalg.qr(rng.normal(size=(dim, min(dim, n_bits - first_bit)))).Q
        for _ in range(_QUANTIZATION_STEPS):
            correlation = unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
            u, _, vt = np.linalg.svd(correlation, full_matrices=False)
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


def compute_binary_codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Encode each vector as a row of 16-bit substrings."""
    return np.packbits(_l2_normalize(vectors) @ projection > 0, axis=1).view(np.uint16)


@cache
def _get_flip_masks(n_flips: int) -> np.ndarray:
    masks = np.arange(2**_SUBSTRING_BITS)
    return masks[np.bitwise_count(masks) == n_flips]


class MultiIndex:
    """One hash table per substring over a shard's rows; keys combine table number and substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.words = _to_uint64_words(codes).T.copy()
        self._rows = np.argsort(codes.T, axis=1, kind="stable").astype(np.int32).ravel()
        bucket_sizes = np.concatenate(
            [np.bincount(column, minlength=2**_SUBSTRING_BITS) for column in codes.T]
        )
        self._filled = bucket_sizes > 0
        self._crowded = bucket_sizes > 1
        self._bounds = np.pad(bucket_sizes.cumsum(dtype=np.int32), (1, 0))
        self._first = self._rows.take(self._bounds[:-1], mode="clip")

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return row indices for ``keys``. Most buckets have at most one row, so need one lookup."""
        keys = keys.compress(self._filled.take(keys))
        collision_keys = keys.compress(self._crowded.take(keys))
        ends = self._bounds[1:].take(collision_keys)
        n_extra = ends - self._bounds.take(collision_keys) - 1
        offsets = np.repeat(ends - np.cumsum(n_extra), n_extra)
        extra_rows = self._rows.take(offsets + np.arange(len(offsets)))
        return np.concatenate([self._first.take(keys), extra_rows], dtype=np.intp)


class HammingBall:
    """Incremental search for the indexed rows within a growing Hamming radius of a query code."""

    def __init__(self, index: MultiIndex, code: np.ndarray) -> None:
        self.radius = -1
        self._index = index
        self._words = _to_uint64_words(code[None])[0]
        self._keys = (np.arange(len(code)) << _SUBSTRING_BITS) + code
        # A row's distance is -1 until a probe hits it.
        self._distances = np.full(index.words.shape[1], -1, np.int16)

    def widen(self, radius: int) -> np.ndarray:
        """Expand to ``radius`` and return the rows within it that were beyond the previous radius.

        Each radius increment probes one table at one more bit flip. A row that no probe has hit
        exceeds the probed distance in every substring, so its total distance exceeds the radius.
        """
        prev_radius, self.radius = self.radius, radius
        steps = (
            divmod(step, len(self._keys)) for step in range(prev_radius + 1, radius + 1)
        )
        keys = np.concatenate(
            [_get_flip_masks(n_flips) ^ self._keys[table] for n_flips, table in steps]
        )
        hit_mask = np.zeros(len(self._distances), bool)
        hit_mask[self._index.probe(keys)] = True
        new_rows = np.flatnonzero(hit_mask & (self._distances < 0))
        distances = np.zeros(len(new_rows), np.int16)
        for index_words, query_word in zip(self._index.words, self._words):
            distances += np.bitwise_count(index_words.take(new_rows) ^ query_word)
        self._distances[new_rows] = distances
        return np.flatnonzero(
            (prev_radius < self._distances) & (self._distances <= radius)
        )


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    padding = np.zeros((len(codes), -codes.shape[1] % 4), np.uint16)
    return np.hstack([codes, padding]).view(np.uint64)


def _estimate_hamming_radius(cosine: float, n_bits: int, margin: float) -> int:
    """Return the expected Hamming distance at ``cosine``, plus ``margin`` standard deviations."""
    cosine = min(1.0, max(-1.0, cosine))
    flip_prob = max(math.acos(cosine) / math.pi, (1 - cosine) / 2)
    stddev = math.sqrt(n_bits * flip_prob * (1 - flip_prob))
    return min(n_bits, math.ceil(n_bits * flip_prob + margin * stddev))


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _search_shard(
    queries: pa.Table, shard: pa.Table, projection: np.ndarray, k: int, margin: float
) -> Iterator[dict]:
    if not queries.num_rows or not shard.num_rows:
        return
    dim, n_bits = projection.shape
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard, dim)
    query_vectors = _to_matrix(queries, dim)
    index = MultiIndex(compute_binary_codes(vectors, projection))
    max_norm = np.linalg.norm(vectors, axis=1).max()
    codes = compute_binary_codes(query_vectors, projection)
    thresholds = queries["floor"].to_pylist()
    for query_id, query, code, threshold in zip(
        queries["id"].to_pylist(), query_vectors, codes, thresholds
    ):
        ball = HammingBall(index, code)
        top_ids = ids[:0]
        top_scores = np.empty(0)
        # Even the largest-norm vector needs a cosine of threshold / max_score to qualify.
        max_score = np.linalg.norm(query) * max_norm
        while ball.radius < (
            target_radius := _estimate_hamming_radius(
                threshold / max_score, n_bits, margin
            )
        ):
            new_rows = ball.widen(min(target_radius, ball.radius + len(code)))
            scores = np.einsum("ij,j->i", vectors.take(new_rows, axis=0), query)
            eligible = (ids[new_rows] != query_id) & (scores >= threshold)
            top_ids = np.append(top_ids, ids[new_rows[eligible]])
            top_scores = np.append(top_scores, scores[eligible])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            if len(top_ids) == k:
                threshold = top_scores[-1]
        if len(top_ids):
            yield {"query_id": query_id, "vec_id": top_ids, "score": top_scores}


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda v: v != 0)
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return write_to_staging(by_id.agg(F.min(vector).alias("vector")))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _iter_shard_batches(n_shards: int) -> Iterator[range]:
    start, stop = 0, _SHARD_BATCH_GROWTH_FACTOR
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start = stop
        stop = stop * _SHARD_BATCH_GROWTH_FACTOR


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _with_score_thresholds(
    queries: DataFrame, top_k_df: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's current k-th best score as ``floor``, or -inf with fewer than k results."""
    if top_k_df is None:
        return queries.withColumn("floor", F.lit(-math.inf))
    thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    return queries.join(never_broadcast(thresholds_df), "id", "left").fillna(
        {"floor": -math.inf}
    )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` candidates by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``. Ties go to the
    smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all
    are returned.

    Rows are dropped if the id or vector is null, or if the vector is zero, empty or contains a null
    or non-finite value. Rows are deduplicated by id, keeping the vector that sorts first. Shorter
    vectors are zero-padded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.selectExpr("count(*)", "coalesce(max(size(vector)), 1)").first()
        for df in (queries, candidates)
    )
    sample = candidates.orderBy(F.xxhash64("id", F.lit(config.seed))).limit(
        config.sample_rows
    )
    sample = _to_matrix(sample.toArrow(), max(query_dim, candidate_dim))
    projection = learn_projection(
        sample, config.n_substrings * _SUBSTRING_BITS, config.seed
    )
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.list_(pa.int64()),
            "score": pa.list_(pa.float64()),
        }
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = _search_shard(block, shard, projection, k, config.margin)
        return pa.Table.from_pylist(list(matches), schema)

    n_shards = n_candidates // config.shard_rows + 1
    block_size_bounds = (_MIN_QUERIES_PER_BLOCK, config.block_queries)

    def search_shard_batch(shard_batch: range, top_k_df: DataFrame | None) -> DataFrame:
        n_partitions = compute_num_partitions(
            queries.sparkSession, n_queries * len(shard_batch), *block_size_bounds
        )
        n_blocks = math.ceil(n_partitions / len(shard_batch))
        blocked_df = _with_score_thresholds(queries, top_k_df, k).withColumn(
            "block", _hash_partition_id(n_blocks)
        )
        sharded_df = candidates.withColumn(
            "shard", _hash_partition_id(n_shards) - shard_batch.start
        )
        sharded_df = sharded_df.filter(F.col("shard").between(0, len(shard_batch) - 1))
        blocks, shards = (
            df.withColumn("cell", F.col("block") * len(shard_batch) + F.col("shard"))
            .drop("block", "shard")
            .repartitionById(n_blocks * len(shard_batch), "cell")
            .groupBy("cell")
            for df in (
                blocked_df.withColumn(
                    "shard", _explode_partition_ids(len(shard_batch))
                ),
                sharded_df.withColumn("block", _explode_partition_ids(n_blocks)),
            )
        )
        matches_df = blocks.cogroup(shards).applyInArrow(search, _SEARCH_RESULT_SCHEMA)
        matches_df = matches_df.select(
            "query_id", F.inline(F.arrays_zip("vec_id", "score"))
        )
        return _select_top_k(
            matches_df if top_k_df is None else matches_df.union(top_k_df.drop("rank")),
            k,
        )

    first_batch, *remaining_batches = _iter_shard_batches(n_shards)
    top_k_df = search_shard_batch(first_batch, None)
    for shard_batch in remaining_batches:
        top_k_df = search_shard_batch(shard_batch, write_to_staging(top_k_df))
    return top_k_df
