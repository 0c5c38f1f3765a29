"""Cosine nearest-neighbour search using randomly rotated one-bit codes (Gao and Long, 2024).

Each unit vector is centred, randomly rotated and quantized to its sign bits. With three correction
scalars, these bits give an unbiased estimate of any inner product and a bound on its error. A vector
is scored exactly only if that bound does not rule it out of the top k.

Query blocks are paired with index blocks in tiles of bounded size, and each tile returns only its
local top k. As a result, only the rotation is broadcast, and duplicate vectors add no extra rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from colsift.frames import aggregate
from colsift.llm.common.arrays import packed, unpack_binary
from colsift.llm.common.batches import (
    Columns,
    map_slices,
    prepare_workers,
    with_computed_columns,
)
from colsift.llm.common.columns import column, id_column
from colsift.llm.common.steps import stored

# Low-dimensional vectors are rotated into this many dimensions, as the error scales as 1/sqrt(bits).
MIN_BITS = 256
# The error bound in standard deviations; a borderline neighbour is missed once in 700 times.
CONFIDENCE = 3.0
BLOCK_VALUES = 2**20

_MIN_BLOCK_ROWS = 256
_QUERIES_AT_ONCE = 128
_FOUND = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


class Quantizer:
    """A one-bit quantizer that randomly rotates residuals from ``centre`` into ``n_bits`` dimensions."""

    def __init__(
        self, centre: np.ndarray, min_bits: int = MIN_BITS, seed: int = 0
    ) -> None:
        self.centre = centre
        self.n_bits = 64 * ceil(max(len(centre), min_bits) / 64)
        gaussian = np.random.default_rng(seed).standard_normal(
            (self.n_bits, len(centre))
        )
        self._rotation = np.linalg.qr(gaussian).Q.T.astype(np.float32)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the packed code, ``scale``, ``shift`` and ``spread`` of each vector.

        ``scale`` corrects for keeping only the signs, ``shift`` is the query-independent term of
        the inner product, and ``spread`` is the standard deviation of the error.
        """
        residuals, rotated = self._offsets(vectors)
        radius = np.linalg.norm(residuals, axis=1)
        scale = radius**2 / np.maximum(np.abs(rotated).sum(axis=1), 1e-30)
        spread = np.sqrt(
            np.maximum(self.n_bits * scale**2 - radius**2, 0) / (self.n_bits - 1)
        )
        return np.packbits(rotated > 0, axis=1), scale, residuals @ self.centre, spread

    def estimates(self, queries: np.ndarray, *encoded: np.ndarray) -> Iterator[tuple]:
        """Yield each query's estimated cosines to the ``encoded`` vectors, with standard errors."""
        codes, scale, shift, spread = encoded
        signs = np.unpackbits(codes, axis=1).T * np.float32(2) - 1
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            residuals, rotated = self._offsets(
                queries[start : start + _QUERIES_AT_ONCE]
            )
            for residual, products in zip(residuals, rotated @ signs):
                centre_product = (residual + self.centre) @ self.centre
                yield products * scale + shift + centre_product, spread * sqrt(
                    residual @ residual
                )

    def _offsets(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = vectors / _l2_norms(vectors)[:, None] - self.centre
        return residuals, residuals.astype(np.float32) @ self._rotation


@dataclass(frozen=True)
class BitIndex:
    """A materialized table of ``n_rows`` vectors with their codes, and its broadcast quantizer."""

    entries: DataFrame
    n_rows: int
    quantizer: Broadcast

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = CONFIDENCE,
        *,
        skip_own_id: bool = True,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of each query's top ``k``.

        The score is the exact cosine similarity in double precision, and ties go to the smaller id.
        Queries are filtered and deduplicated as in :func:`build_index`. A query with fewer than
        ``k`` candidates returns all of them, or no rows if it has none. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("at least one neighbour must be asked for")
        spark = queries.sparkSession
        dimension = len(self.quantizer.value.centre)
        valid_queries = stored(
            _deduplicate_by_id(
                _filter_valid_vectors(queries, id_col, vector_col), dimension
            ),
            "queries",
        )
        block_rows = max(BLOCK_VALUES // max(dimension, 64), 1)
        n_query_blocks = max(ceil(valid_queries.count() / block_rows), 1)
        # Split a small index into more blocks so that every core gets a tile.
        min_blocks = ceil(spark.sparkContext.defaultParallelism / n_query_blocks)
        min_blocks = min(min_blocks, self.n_rows // _MIN_BLOCK_ROWS)
        n_blocks = max(ceil(self.n_rows / block_rows), min_blocks, 1)

        def group_by_tile(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ):
            return df.selectExpr(
                "*",
                f"int(pmod(xxhash64(id), {n_buckets})) AS {bucket_col}",
                f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            ).groupBy("query_block", "block")

        quantizer = self.quantizer

        def search_tile(tile_queries: pa.Table, entries: pa.Table) -> pa.Table:
            neighbours = _search_tile(
                quantizer.value, tile_queries, entries, k, confidence, skip_own_id
            )
            columns = [np.concatenate(parts) for parts in zip(*neighbours)]
            return pa.table(columns, schema=_FOUND) if columns else _FOUND.empty_table()

        prepare_workers(spark)
        query_tiles = group_by_tile(
            valid_queries, "query_block", n_query_blocks, "block", n_blocks
        )
        index_tiles = group_by_tile(
            self.entries, "block", n_blocks, "query_block", n_query_blocks
        )
        neighbours = query_tiles.cogroup(index_tiles).applyInArrow(
            search_tile, from_arrow_schema(_FOUND)
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return neighbours.selectExpr("query_id", rank_expr, "vec_id", "score").where(
            f"rank <= {k}"
        )


def build_index(
    vectors: DataFrame,
    min_bits: int = MIN_BITS,
    seed: int = 0,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> BitIndex:
    """Build an index by quantizing ``vectors`` around their mean direction.

    A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common length. Rows are deduplicated by id, keeping
    the smallest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dimension = valid_vectors.selectExpr("mode(size(vector), true)").first()[0] or 1
    deduplicated = stored(_deduplicate_by_id(valid_vectors, dimension), "vectors")
    centre = _compute_mean_direction(deduplicated, dimension)
    quantizer = vectors.sparkSession.sparkContext.broadcast(
        Quantizer(centre, min_bits, seed)
    )

    def encode(cells: pa.Array) -> Columns:
        codes, *scalars = quantizer.value.encode(_to_scaled_matrix(cells))
        return (
            packed(codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)),
            *scalars,
        )

    schema = "code binary, scale double, shift double, spread double"
    entries = stored(
        with_computed_columns(deduplicated, [F.col("vector")], encode, schema),
        "bit-index",
    )
    return BitIndex(entries, entries.count(), quantizer)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(id_column(id_col), column(vector_col).cast("array<double>")).toDF(
        "id", "vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return typed.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    return aggregate(
        vectors.where(f"size(vector) = {dimension}"), ["id"], vector="min(vector)"
    )


def _compute_mean_direction(vectors: DataFrame, dimension: int) -> np.ndarray:
    def sum_unit_vectors(cells: pa.Array) -> Columns:
        matrix = _to_scaled_matrix(cells)
        sums = (matrix / _l2_norms(matrix)[:, None]).sum(axis=0)
        return np.arange(dimension), sums, np.full(dimension, len(matrix))

    partial_sums = map_slices(
        vectors.select("vector"), sum_unit_vectors, "axis long, total double, n long"
    )
    means = dict(
        aggregate(partial_sums, ["axis"], mean="sum(total) / sum(n)").collect()
    )
    return np.array([means.get(axis, 0.0) for axis in range(dimension)])


def _to_scaled_matrix(cells: pa.ListArray) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow without changing cosines."""
    matrix = cells.flatten().to_numpy().reshape(len(cells), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _search_tile(
    quantizer: Quantizer,
    queries: pa.Table,
    entries: pa.Table,
    k: int,
    confidence: float,
    skip_own_id: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's id with the ids and cosine similarities of its top ``k`` in the tile."""
    if not len(queries) or not len(entries):
        return
    query_vectors, vectors = (
        _to_scaled_matrix(table["vector"].combine_chunks())
        for table in (queries, entries)
    )
    ids = entries["id"].to_numpy()
    norms = _l2_norms(vectors)
    codes = unpack_binary(entries["code"].combine_chunks())[0].reshape(len(ids), -1)
    scalars = (entries[name].to_numpy() for name in ("scale", "shift", "spread"))
    estimates = quantizer.estimates(query_vectors, codes, *scalars)

    def compute_cosines(query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return (vectors[indices] * query).sum(axis=1) / (
            norms[indices] * _l2_norms(query[None])
        )

    for query_id, query, (estimate, std_error) in zip(
        queries["id"].to_numpy(), query_vectors, estimates
    ):
        candidates = np.flatnonzero((ids != query_id) | (not skip_own_id))
        if len(candidates) > 2 * k:
            # Rescore the top 2k estimates exactly to get a lower bound on the k-th best cosine.
            shortlist = candidates[
                np.argpartition(estimate[candidates], -2 * k)[-2 * k :]
            ]
            min_score = np.sort(compute_cosines(query, shortlist))[-k]
            # The epsilon covers rounding error in the single-precision estimates.
            upper_bounds = estimate + confidence * std_error + 1e-5
            upper_bounds[shortlist] = np.inf
            candidates = candidates[upper_bounds[candidates] >= min_score]
        exact_scores = compute_cosines(query, candidates)
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], exact_scores[top_k]
