"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Each tile pairs a block of queries with a block of candidates. Multiplying their int8 codes gives distance estimates
whose error is bounded by the sum of the two vectors' quantisation errors. Only pairs that these bounds cannot prune
are rescored in double precision, so no neighbour is missed. The per-tile top-k lists are then heap-merged.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_MAX_MATRIX_CELLS = 1 << 20
_ROWS_PER_BATCH = 10_000
# Allowance for floating-point error in the bounds themselves, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block: int = 8192,
    candidate_block: int = 8192,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by Euclidean distance, excluding the query itself.

    Returns ``query_id, rank, vec_id, score``. Both inputs need ``vec_id`` and ``embedding``; other columns are
    ignored. A task holds one block per side, of about ``query_block`` and ``candidate_block`` rows. Ranks start
    at 1, and ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id is null or the vector is null, all zeros or has a null or non-finite component.
    Only vectors of the same dimension are compared. Duplicate ids are resolved by keeping the vector that sorts
    first.
    """
    n_query_blocks = max(1, math.ceil(queries.count() / query_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))
    tile_keys = "query_block", "candidate_block", "n_dimensions"
    left = _assign_tiles(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    right = _assign_tiles(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        results = (
            list(_search_tile(query_rows, candidate_rows, k))
            if query_rows and candidate_rows
            else []
        )
        return (
            pa.table(list(zip(*results)), schema=_PARTIAL_SCHEMA)
            if results
            else _PARTIAL_SCHEMA.empty_table()
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_merge_top_k(batches, k), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=_RESULT_SCHEMA)

    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    partial_top_k = tiles.applyInArrow(
        search, "query_id long, scores array<double>, vec_ids array<long>"
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double"
    )


def _assign_tiles(
    df: DataFrame, own: str, n_own_blocks: int, other: str, n_other_blocks: int
) -> DataFrame:
    """Hash valid, deduplicated rows into blocks by id and replicate them for every block of the other side."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )
    return deduplicated.select(
        "*",
        F.size(vector).alias("n_dimensions"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_own_blocks)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(other),
    )


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``codes * scale``, with each approximation's squared norm and quantisation error."""

    codes: np.ndarray
    scale: np.ndarray
    square: np.ndarray
    error: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise vectors to int8 with a per-vector scale.

    The codes are stored in the narrowest float type that keeps their dot products exact, since only float types
    have fast matrix routines.
    """
    scale = (abs(vectors).max(axis=1) / 127).clip(min=np.finfo(float).tiny)
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    dequantised = codes * scale[:, None]
    sq_norm = (dequantised**2).sum(axis=1)
    error = np.linalg.norm(
        vectors - dequantised, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norm)
    return QuantisedVectors(
        codes.astype(np.float32 if vectors.shape[1] * 127**2 < 1 << 24 else float),
        scale,
        sq_norm,
        error,
    )


def distance_bounds(
    a: QuantisedVectors, b: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise distances, using the triangle inequality."""
    dot_products = (a.codes @ b.codes.T) * a.scale[:, None] * b.scale
    estimate = np.sqrt((a.square[:, None] + b.square - 2 * dot_products).clip(min=0))
    error = a.error[:, None] + b.error
    return estimate - error, estimate + error


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int
) -> Iterator[tuple]:
    query_ids, queries = _ids_and_vectors(query_rows)
    candidate_ids, candidates = _ids_and_vectors(candidate_rows)
    quantised_candidates = quantise(candidates)
    # The query itself may be among the nearest candidates, so prune at the (k + 1)-th smallest upper bound.
    cutoff_index = min(k, len(candidate_ids) - 1)
    batch_size = max(1, _MAX_MATRIX_CELLS // len(candidate_ids))
    for start in range(0, len(queries), batch_size):
        lower, upper = distance_bounds(
            quantise(queries[start : start + batch_size]), quantised_candidates
        )
        prune_mask = (
            lower > np.partition(upper, cutoff_index, axis=1)[:, cutoff_index, None]
        )
        for query_id, query, is_pruned in zip(
            query_ids[start:], queries[start:], prune_mask
        ):
            shortlist = np.flatnonzero(~is_pruned & (candidate_ids != query_id))
            distances = np.sqrt(((candidates[shortlist] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((candidate_ids[shortlist], distances))[:k]
            yield query_id, distances[top_k], candidate_ids[shortlist[top_k]]


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(float).reshape(len(table), -1)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge each query's sorted partial results in a streaming pass, holding at most ``2 * k`` neighbours."""
    partial_results = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    for query_id, group in groupby(partial_results, itemgetter(0)):
        top_k = []
        for _, scores, ids in group:
            top_k = list(islice(heapq.merge(top_k, zip(scores, ids)), k))
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )
