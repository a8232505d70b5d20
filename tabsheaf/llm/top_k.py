"""Exact maximum inner product search over norm-sorted vectors (based on FEXIPRO, Li et al., 2017).

Vectors are scanned by descending norm, and two Cauchy-Schwarz bounds prune most candidates. First,
a query terminates early once `|q| |v|` falls below its current k-th best score. Second, an SVD
rotation concentrates the vectors' energy in the leading dimensions, and the partial inner product
over those plus the product of the residual norms is an upper bound on the score. Only the remaining
pairs are scored, using the original components.

The sorted vectors are partitioned into *bands* and the queries into *blocks*; a task holds one
(block, band) *tile* at a time. The highest-norm band is searched first. Its scores set per-query
thresholds (`floor`) for the other bands, and a tile is pruned if none of its queries can reach its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabsheaf.llm.workers import prepare_workers
from tabsheaf.plans.numbering import with_row_number
from tabsheaf.plans.scratch import materialize

# Bounds are relaxed by this fraction of `|q| |v|`, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_VECTORS_PER_BATCH = 256
_COMPONENTS_PER_PRODUCT = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Top-`k` search settings. Partial sums cover the leading dimensions that hold the fraction `energy` of total energy."""

    k: int = 10
    energy: float = 0.8
    vectors_per_band: int = 8192
    queries_per_block: int = 4096

    def __post_init__(self):
        if min(self.k, self.vectors_per_band, self.queries_per_block) < 1:
            raise ValueError("k and the sizes of bands and blocks must be at least 1")


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's top `k` vectors as `(query_id, rank, vec_id, score)`. Both inputs are `(vec_id, embedding)`.

    Ranks start at 1, ties go to the smaller id, and all candidates are returned if there are fewer
    than `k`. If both inputs hold integers, scores are exact `bigint`s, and norms that could overflow
    them raise `OverflowError`; otherwise scores are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate vectors are separate candidates. Identical queries are
    deduplicated, while different queries that share an id are ranked separately. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    prepare_workers(vectors.sparkSession)
    vectors = with_row_number(
        _filter_valid_vectors(vectors, score_type),
        "place",
        [F.desc("norm"), "vec_id"],
        after=-1,
    )
    vectors = vectors.withColumn(
        "band", F.expr(f"place div {config.vectors_per_band}")
    ).drop("place")
    queries = with_row_number(
        _filter_valid_vectors(queries, score_type).distinct(),
        "query_no",
        ["vec_id"],
        after=-1,
    )
    queries = queries.withColumn(
        "block", F.expr(f"query_no div {config.queries_per_block}")
    )

    width, max_norm, last_band = vectors.agg(
        F.max(F.size("embedding")), F.max("norm"), F.max("band")
    ).first()
    if (
        score_type == "bigint"
        and (max_norm or 0)
        * (queries.agg(F.max("norm")).first()[0] or 0)
        * (1 + _TOLERANCE)
        >= 2**63
    ):
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    basis = vectors.sparkSession.sparkContext.broadcast(
        _compute_svd_basis(vectors, width or 1, config.energy)
    )

    def search_tile(block: pa.Table, band: pa.Table) -> pa.Table:
        return _search_band(block, band, basis.value, config.k, exclude_self)

    def search_tiles(tiles: DataFrame, queries_with_thresholds: DataFrame) -> DataFrame:
        group_by_tile = partial(_replicate_to_tiles, tiles=tiles)
        cogrouped = group_by_tile(queries_with_thresholds, "block").cogroup(
            group_by_tile(vectors, "band")
        )
        return cogrouped.applyInArrow(
            search_tile,
            f"query_no bigint, query_id bigint, vec_id bigint, score {score_type}",
        )

    no_threshold = float("-inf")
    first_tiles = queries.select(
        "block", F.lit(0).cast("bigint").alias("band")
    ).distinct()
    candidates = materialize(
        search_tiles(first_tiles, queries.withColumn("floor", F.lit(no_threshold)))
    )
    if last_band:
        threshold = F.when(F.count("*") == config.k, F.min("score").cast("double"))
        thresholds = candidates.groupBy("query_no").agg(threshold.alias("floor"))
        queries_with_thresholds = materialize(
            queries.join(thresholds, "query_no", "left").fillna({"floor": no_threshold})
        )
        candidates = candidates.union(
            search_tiles(
                materialize(
                    _find_candidate_tiles(queries_with_thresholds, vectors, last_band)
                ),
                queries_with_thresholds,
            )
        )

    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= config.k
    )


def _filter_valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return rows.where(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{number}>"),
        F.sqrt(squared_norm).alias("norm"),
    )


def _replicate_to_tiles(rows: DataFrame, on: str, tiles: DataFrame):
    """Replicate rows to each tile of their block or band and group by tile. `toDF` avoids ambiguous cogroup columns."""
    replicated = rows.join(tiles, on)
    return replicated.toDF(*replicated.columns).groupBy("block", "band")


def _find_candidate_tiles(
    queries: DataFrame, vectors: DataFrame, last_band: int
) -> DataFrame:
    """Return the `(block, band)` tiles after the first band where at least one query could reach its threshold."""
    blocks = queries.groupBy("block").agg(
        F.expr("min(if(floor > 0, try_divide(floor, norm), 0)) as needed")
    )
    bands = vectors.groupBy("band").agg(F.max("norm").alias("longest"))
    tiles = blocks.withColumn(
        "band", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(last_band)))
    )
    return (
        tiles.join(bands, "band")
        .where(F.col("longest") * (1 + _TOLERANCE) >= F.col("needed"))
        .select("block", "band")
    )


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Stack embeddings into a matrix, zero-padded or truncated to `width`. Extra components would only multiply zeros."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _compute_svd_basis(
    vectors: DataFrame, width: int, energy_fraction: float
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, computed from the Gram matrix, and how many capture `energy_fraction`."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            _to_matrix(batch["embedding"], width).astype(float) for batch in batches
        )
        cells = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    partial_grams = vectors.select("embedding").mapInArrow(
        compute_partition_gram, "cell bigint, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    rotation, energies, _ = np.linalg.svd(gram.reshape(width, width), hermitian=True)
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energies), energy_fraction * energies.sum())) + 1,
    )


class _ProjectedVectors:
    """A task's queries or vectors, in original form and as leading SVD components with a residual norm."""

    def __init__(self, rows: pa.Table, basis: tuple[np.ndarray, int]):
        rotation, n_leading = basis
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.components = _to_matrix(rows["embedding"].combine_chunks(), len(rotation))
        rotated = self.components @ rotation
        # Append the residual norm so that one inner product gives the partial sum plus the residual bound.
        self.bounding = np.column_stack(
            [rotated[:, :n_leading], np.linalg.norm(rotated[:, n_leading:], axis=1)]
        )


def _search_band(
    block: pa.Table,
    band: pa.Table,
    basis: tuple[np.ndarray, int],
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Return the top `k` vectors in `band` for each query in `block`, pruning those below the query's threshold."""
    queries = _ProjectedVectors(block, basis)
    vectors = _ProjectedVectors(band.sort_by([("norm", "descending")]), basis)
    thresholds = block["floor"].to_numpy().copy()
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.components.dtype),
    )
    for start in range(0, len(vectors.ids), _VECTORS_PER_BATCH):
        upper_bounds = queries.norms * vectors.norms[start]
        active = np.flatnonzero(upper_bounds * (1 + _TOLERANCE) >= thresholds)
        if not len(active):
            break
        batch = slice(start, start + _VECTORS_PER_BATCH)
        is_candidate = (
            queries.bounding[active] @ vectors.bounding[batch].T
            >= (thresholds - upper_bounds * _TOLERANCE)[active, None]
        )
        if exclude_self:
            is_candidate &= queries.ids[active, None] != vectors.ids[batch]
        rows, columns = np.nonzero(is_candidate)
        rows, columns = active[rows], columns + start
        scores = _products(queries.components, rows, vectors.components, columns)
        meets_threshold = scores >= thresholds[rows]
        merged = map(
            np.concatenate,
            zip(
                top_k,
                (
                    rows[meets_threshold],
                    vectors.ids[columns[meets_threshold]],
                    scores[meets_threshold],
                ),
            ),
        )
        top_k = _keep_top_k(*merged, k, thresholds)
    rows, ids, scores = top_k
    return pa.table(
        {
            "query_no": block["query_no"].to_numpy()[rows],
            "query_id": queries.ids[rows],
            "vec_id": ids,
            "score": scores,
        }
    )


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_batches = len(rows) * left.shape[1] // _COMPONENTS_PER_PRODUCT + 1
    batches = zip(np.array_split(rows, n_batches), np.array_split(columns, n_batches))
    return np.concatenate(
        [
            np.einsum("pd,pd->p", left[left_idx], right[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _keep_top_k(
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each query's top `k` results, and update `thresholds` in place for queries that have `k` results."""
    order = np.lexsort((ids, -scores, rows))
    ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    kth_idx = order[ranks == k - 1]
    top_k_idx = order[ranks < k]
    thresholds[rows[kth_idx]] = scores[kth_idx]
    return rows[top_k_idx], ids[top_k_idx], scores[top_k_idx]
