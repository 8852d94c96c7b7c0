"""Exact top-k inner product search over vectors sorted by norm (after Li, Chan, Yiu and Mamoulis, 2017).

Spark sorts the vectors by descending L2 norm (``length``) and splits them into *bands*; queries are
hashed into buckets (``lot``). Each (query bucket, band) pair is a tile, the unit of work, whose size is
bounded regardless of how the vectors cluster. Bands are processed in rounds of increasing size, and a
query's current k-th best score is the threshold (``floor``) that any later vector must reach.
The Cauchy-Schwarz inequality gives two upper bounds for pruning:

- No score exceeds the product of the two norms. Once that product is below a query's threshold, the
  query is finished and is not sent to later bands.
- Vectors are rotated onto their singular directions, which concentrates most of a score in its first
  terms. Their partial sum plus the product of the two residual norms bounds the score.

Only pairs that pass both bounds are scored, using exact integer arithmetic, so rounding can affect run
time but never the result. The bounds cannot distinguish duplicate vectors, so each tile first drops
the duplicates that would lose every tie-break.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    pmod,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tablelens.functions.numbers import is_finite
from tablelens.llm.arrays import MAX_ID, group_rows, concat_ranges
from tablelens.operators.ranking import top_n_per_group, with_global_row_number
from tablelens.runtime import materialize

TILE_VALUES = 2**20
WAVE_GROWTH = 8
MAX_TASKS = 2**17

# Dimensions beyond this limit are not rotated and count towards the residual.
MAX_ROTATION_DIMS = 1024
# Partial sums are cut off where the cumulative energy (share of the total squared norm) reaches these values.
ENERGY_THRESHOLDS = (0.5, 0.75, 0.9, 0.97)

QUERY_BATCH_SIZE = 512
VECTOR_BATCH_SIZE = 2048
# Scoring one pair individually costs about as much as scoring this many in a matrix product.
SINGLE_PAIR_COST = 64

LEAST_SCORE, GREATEST_SCORE = -(2**63), 2**63 - 1
MATCHES_SCHEMA = "query long, score long, vec_id long"


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it to a long; return null if any is null or not finite."""
    values = vector.cast("array<double>")
    is_valid = forall(values, lambda value: coalesce(is_finite(value), lit(False)))
    return when(
        is_valid, transform(values, lambda value: F.floor(value * float(scale)))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored,
    regardless of name. Ties are broken by the smaller id. With ``skip_own_id``, a query never matches
    a row with the same id.

    Rows with a null id, vector or component are dropped. Missing components are treated as 0, so vectors
    may be empty or differ in dimension. Duplicate rows count as separate queries and matches. Scores are
    clamped to the 64-bit range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    query_table = _VectorTable.of(queries)
    vector_table = _VectorTable.of(vectors)
    width = max(query_table.width, vector_table.width, 1)
    tile_rows = max(1, tile_values // width)
    n_bands = math.ceil(vector_table.n_rows / tile_rows)
    basis = SvdBasis.fit(vector_table.rows, width)
    bands = with_global_row_number(vector_table.rows, [desc("length"), "vec_id"])
    bands = bands.selectExpr(
        "vec_id", "vector", "length", f"(position - 1) DIV {tile_rows} AS band"
    )
    numbered_queries = with_global_row_number(query_table.rows, ["vec_id"], "query")
    active_queries = numbered_queries.withColumns(
        {"floor": lit(LEAST_SCORE), "floor_id": lit(MAX_ID)}
    )

    def search(query_bucket: pa.Table, band: pa.Table) -> pa.Table:
        return search_tile(query_bucket, band, basis, k, skip_own_id)[0]

    top_k = spark.createDataFrame([], f"{MATCHES_SCHEMA}, rank int")
    start = 0
    end = 1
    while start < n_bands:
        round_vectors = bands.filter(col("band").between(start, end - 1))
        if start:
            thresholds = top_k.filter(col("rank") == k).selectExpr(
                "query", "score AS floor", "vec_id AS floor_id"
            )
            active_queries = active_queries.drop("floor", "floor_id").join(
                thresholds, "query", "left"
            )
            active_queries = active_queries.fillna(
                {"floor": LEAST_SCORE, "floor_id": int(MAX_ID)}
            )
            norm_bound = round_vectors.agg(F.max("length")).first()[0] * (
                1 + _float32_error_bound(width)
            )
            active_queries = materialize(
                active_queries.filter(col("length") * norm_bound >= col("floor"))
            )
        if not (n_buckets := math.ceil(active_queries.count() / tile_rows)):
            break
        matches = _cogroup_tiles(
            active_queries, n_buckets, round_vectors, range(start, end)
        ).applyInArrow(search, MATCHES_SCHEMA)
        order = [desc("score"), "vec_id"]
        top_k = materialize(
            top_n_per_group(
                matches.union(top_k.drop("rank")) if start else matches,
                ["query"],
                order,
                k,
            )
        )
        start, end = end, min(end * WAVE_GROWTH, n_bands)
    query_ids = numbered_queries.selectExpr("query", "vec_id AS query_id")
    return top_k.join(query_ids, "query").select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _VectorTable:
    """The valid rows with their L2 norm (``length``), with vectors downcast to a narrow integer type that fits."""

    rows: DataFrame
    n_rows: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        rows = df.select(col("vec_id").cast("long"), "vector")
        if not rows.dtypes[1][1].endswith("int>"):
            raise TypeError("vector must be an array of integers; see `quantized`")
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        rows = materialize(rows.withColumn("length", sqrt(squared_norm))).dropna()
        n_rows, width, max_norm = rows.agg(
            count("*"), F.max(size("vector")), F.max("length")
        ).first()
        dtypes = (
            dtype
            for bits, dtype in ((7, "tinyint"), (15, "smallint"), (31, "int"))
            if (max_norm or 0) < 2**bits
        )
        return cls(
            rows.withColumn(
                "vector", col("vector").cast(f"array<{next(dtypes, 'long')}>")
            ),
            n_rows,
            width or 0,
        )


def _cogroup_tiles(
    queries: DataFrame, n_buckets: int, vectors: DataFrame, bands: range
):
    """Cogroup every query bucket with every band of a round, assigning tiles to tasks round-robin.

    Queries are bucketed by hash so that buckets stay balanced regardless of which queries have finished.
    """
    n_tasks = min(n_buckets * len(bands), MAX_TASKS)
    bucketed_queries = queries.withColumn(
        "lot", pmod(xxhash64("query"), lit(n_buckets))
    )
    bucketed_queries = bucketed_queries.selectExpr(
        "*", f"explode(sequence({bands[0]}L, {bands[-1]}L)) AS band"
    )
    vectors = vectors.selectExpr("*", f"explode(sequence(0L, {n_buckets - 1}L)) AS lot")
    tile = (col("band") * n_buckets + col("lot")).alias("tile")
    task = (tile % n_tasks).cast("int").alias("task")
    sides = [
        side.select(task, tile, *side.drop("lot", "band").columns)
        for side in (bucketed_queries, vectors)
    ]
    bucketed_queries, vectors = (
        side.repartitionById(n_tasks, col("task")).groupBy("task", "tile")
        for side in sides
    )
    return bucketed_queries.cogroup(vectors)


@dataclass(frozen=True)
class SvdBasis:
    """Right singular vectors (``directions``) by descending singular value, and partial-sum cutoffs (``cuts``)."""

    width: int
    directions: np.ndarray
    cuts: tuple[int, ...]

    @classmethod
    def fit(cls, rows: DataFrame, width: int) -> Self:
        """Fit the basis from the Gram matrix of all rows, aggregated on the executors."""
        n_dims = min(width, MAX_ROTATION_DIMS)

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((n_dims, n_dims))
            for batch in batches:
                matrix = _matrix(batch.column(0), n_dims).astype(float)
                gram += matrix.T @ matrix
            cells = np.flatnonzero(np.tril(gram))
            yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

        prefixes = rows.select(F.slice("vector", 1, n_dims).alias("head"))
        partial_grams = prefixes.mapInArrow(
            compute_partial_gram, "cell long, value double"
        )
        cells, values = (
            column.to_numpy()
            for column in partial_grams.groupBy("cell").sum("value").toArrow().columns
        )
        return cls.of_gram(
            np.bincount(cells, values, n_dims**2).reshape(n_dims, n_dims), width
        )

    @classmethod
    def of_gram(cls, gram: np.ndarray, width: int) -> Self:
        eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
        cum_energy = np.cumsum(eigenvalues[::-1].clip(0))
        cuts = {
            *(
                np.searchsorted(
                    cum_energy, np.multiply(ENERGY_THRESHOLDS, cum_energy[-1])
                )
                + 1
            ).tolist(),
            len(gram),
        }
        return cls(width, eigenvectors[:, ::-1].copy(), tuple(sorted(cuts)))

    def summary(self, unit_vectors: np.ndarray, cut: int) -> np.ndarray:
        """Return the first ``cut`` rotated components and the residual norm.

        The inner product of two summaries is an upper bound on that of their unit vectors.
        """
        projected = unit_vectors[:, : len(self.directions)] @ self.directions[:, :cut]
        residual = np.sqrt(
            np.maximum(
                np.square(unit_vectors).sum(axis=1) - np.square(projected).sum(axis=1),
                0,
            )
        )
        return np.column_stack((projected, residual)).astype(np.float32)


def search_tile(
    query_bucket: pa.Table, band: pa.Table, basis: SvdBasis, k: int, skip_own_id: bool
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` matches in a band that meet its threshold, and the number of pairs scored.

    The matches follow `MATCHES_SCHEMA`.
    """
    band = _drop_excess_duplicates(band, basis.width, k).sort_by(
        [("length", "descending"), ("vec_id", "ascending")]
    )
    empty_table = pa.table(
        dict.fromkeys(("query", "score", "vec_id"), np.zeros(0, np.int64))
    )
    vectors = _VectorBatch(band, basis)
    matches = [empty_table]
    n_scored = 0
    for start in range(0, len(query_bucket), QUERY_BATCH_SIZE):
        rows = query_bucket.slice(start, QUERY_BATCH_SIZE)
        queries = _VectorBatch(rows, basis)
        top_k = _TopKBuffer(k, rows["floor"].to_numpy(), rows["floor_id"].to_numpy())
        for query_idx, vector_idx in _generate_candidate_pairs(
            queries, vectors, top_k, basis
        ):
            n_scored += len(query_idx)
            if skip_own_id:
                ids_differ = queries.ids[query_idx] != vectors.ids[vector_idx]
                query_idx = query_idx[ids_differ]
                vector_idx = vector_idx[ids_differ]
            top_k.enter(
                query_idx,
                _exact_scores(queries, query_idx, vectors, vector_idx),
                vectors.ids[vector_idx],
            )
        query_idx, score, vec_id = top_k.settle()
        matches.append(
            pa.table(
                {
                    "query": rows["query"].take(query_idx),
                    "score": score,
                    "vec_id": vec_id,
                }
            )
        )
    return pa.concat_tables(matches), n_scored


def _drop_excess_duplicates(band: pa.Table, width: int, k: int) -> pa.Table:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Among equal vectors, a query can match only the ``k`` smallest ids other than its own, each at most ``k`` times.
    """
    if np.unique(band["length"].to_numpy(), return_counts=True)[1].max(initial=0) <= k:
        return band
    values = _matrix(band["vector"], width)
    _, vector_group = np.unique(
        values.view(f"V{values[0].nbytes}").ravel(), return_inverse=True
    )
    first_idx, row_group = group_rows(vector_group, band["vec_id"].to_numpy())
    id_rank = concat_ranges(0, np.bincount(vector_group[first_idx]))
    order = np.argsort(row_group)
    return band.take(
        order[
            (id_rank[row_group[order]] <= k)
            & (concat_ranges(0, np.bincount(row_group)) < k)
        ]
    )


class _VectorBatch:
    def __init__(self, rows: pa.Table, basis: SvdBasis):
        self.ids = rows["vec_id"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        self.values = _matrix(rows["vector"], basis.width)
        unit_vectors = self.values / np.maximum(self.lengths, 1)[:, None]
        self.summary = cache(lambda cut: basis.summary(unit_vectors, cut))


class _TopKBuffer:
    """The running top-k matches of a batch of queries. New entries are buffered to amortize the cost of sorting."""

    def __init__(self, k: int, floor: np.ndarray, floor_id: np.ndarray):
        self.k = k
        self.floor = floor.copy()
        self.floor_id = floor_id.copy()
        self.entries = [np.zeros((3, 0), np.int64)]
        self.n_waiting = 0

    def enter(
        self, query_idx: np.ndarray, score: np.ndarray, vec_id: np.ndarray
    ) -> None:
        threshold = self.floor[query_idx]
        meets_threshold = (score > threshold) | (
            (score == threshold) & (vec_id <= self.floor_id[query_idx])
        )
        self.entries.append(
            np.stack([column[meets_threshold] for column in (query_idx, score, vec_id)])
        )
        self.n_waiting += self.entries[-1].shape[1]
        if 2 * self.n_waiting >= self.k * len(self.floor):
            self.settle()

    def settle(self) -> np.ndarray:
        query_idx, score, vec_id = entries = np.hstack(self.entries)
        entries = entries[:, np.lexsort((vec_id, ~score, query_idx))]
        rank = concat_ranges(1, np.bincount(query_idx))
        query_idx, score, vec_id = entries[:, rank == self.k]
        self.floor[query_idx], self.floor_id[query_idx] = score, vec_id
        self.entries, self.n_waiting = [entries[:, rank <= self.k]], 0
        return self.entries[0]


def _generate_candidate_pairs(
    queries: _VectorBatch, vectors: _VectorBatch, top_k: _TopKBuffer, basis: SvdBasis
) -> Iterator[tuple]:
    """Scan the vectors by descending norm and yield the pairs whose upper bounds meet the current top-k thresholds.

    Partial sums start with few dimensions and are extended while they prune too few pairs.
    """
    tolerance = _float32_error_bound(basis.width)
    start = 0
    cut_idx = 0
    while start < len(vectors.ids):
        chunk = slice(start, start + min(max(start, 2 * top_k.k), VECTOR_BATCH_SIZE))
        upper_bound = queries.lengths * vectors.lengths[start]
        active_idx = np.flatnonzero(upper_bound * (1 + tolerance) >= top_k.floor)
        if not len(active_idx):
            return
        thresholds = (
            top_k.floor[active_idx] / np.maximum(upper_bound[active_idx], 1) - tolerance
        ).astype(np.float32)
        thresholds[top_k.floor[active_idx] == LEAST_SCORE] = -np.inf
        norm_ratios = (vectors.lengths[chunk] / max(vectors.lengths[start], 1)).astype(
            np.float32
        )
        # Thresholds rise during the scan, so retry a shorter partial sum each time the number of scanned vectors doubles.
        cut_idx = max(cut_idx - (start.bit_length() != chunk.stop.bit_length()), 0)
        for cut_idx in range(cut_idx, len(basis.cuts)):
            cut = basis.cuts[cut_idx]
            is_candidate = (
                queries.summary(cut)[active_idx]
                @ (vectors.summary(cut)[chunk].T * norm_ratios)
                >= thresholds[:, None]
            )
            if np.count_nonzero(is_candidate) * SINGLE_PAIR_COST <= is_candidate.size:
                break
        row, column = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        yield active_idx[row], start + column
        start = chunk.stop


def _exact_scores(
    queries: _VectorBatch,
    query_idx: np.ndarray,
    vectors: _VectorBatch,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner product of each pair, clamped to the 64-bit range.

    No partial sum exceeds the product of the norms, so that product determines which numeric type is exact.
    """
    if not len(query_idx):
        return np.zeros(0, np.int64)
    upper_bound = queries.lengths[query_idx] * vectors.lengths[vector_idx]
    offset = vector_idx.min()
    submatrix = vectors.values[offset : vector_idx.max() + 1]
    if upper_bound.max() < 2**52 and len(query_idx) * SINGLE_PAIR_COST > len(
        queries.ids
    ) * len(submatrix):
        return (queries.values.astype(float) @ submatrix.astype(float).T)[
            query_idx, vector_idx - offset
        ].astype(np.int64)
    chunks = np.array_split(
        np.arange(len(query_idx)),
        math.ceil(len(query_idx) * submatrix.shape[1] / TILE_VALUES),
    )
    pairs = (
        (queries.values[query_idx[chunk]], vectors.values[vector_idx[chunk]])
        for chunk in chunks
    )
    scores = np.concatenate(
        [np.einsum("ij,ij->i", left, right, dtype=np.int64) for left, right in pairs]
    )
    for pair_idx in np.flatnonzero(upper_bound >= 2**62):
        score = queries.values[query_idx[pair_idx]].astype(object) @ vectors.values[
            vector_idx[pair_idx]
        ].astype(object)
        scores[pair_idx] = min(max(score, LEAST_SCORE), GREATEST_SCORE)
    return scores


def _float32_error_bound(width: int) -> float:
    """Return an upper bound on the float32 rounding error in the inner product of two unit vectors."""
    return (min(width, MAX_ROTATION_DIMS) + 16) * 2.0**-22


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix
