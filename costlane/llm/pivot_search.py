"""Exact top-k search by integer inner product, with a pivot-distance index (based on Jagadish et al., 2005).

Each vector is assigned to its nearest pivot. A pivot's vectors are sorted by distance and partitioned into annuli of
bounded size. By the triangle inequality, the distance between a query and a vector is at least the difference of their
distances to the pivot, which gives an upper bound on the query's scores in an annulus. A query first searches its home
annulus, then uses its k-th best score there as a threshold to prune annuli with a smaller upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from costlane.llm import arrays
from costlane.llm.frames import all_finite, all_salts, salt, materialise
from costlane.operators.groups import aggregate_by_key

Numbers = TypeVar("Numbers", np.ndarray, Column)

# Limit on the total number of pivot components, since the pivots are broadcast to every executor.
MAX_PIVOT_VALUES = 2**20

_SAMPLE_PER_PIVOT = 8
_PIVOT_REFINEMENTS = 5
_ROWS_PER_RING = 256
_QUERIES_PER_TASK = 1024
_ANNULUS_KEY = ["pivot", "annulus"]


def quantize(embedding: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if any component is null or non-finite, or if scores could overflow 64 bits.
    """
    scaled = transform(embedding.cast("array<double>"), lambda x: x * scale)
    sq_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(
        all_finite(scaled) & (sq_norm_bound < 9e18),
        transform(scaled, lambda x: floor(x)),
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of a table's vectors, partitioned by pivot and annulus.

    Attributes:
        pivots: a broadcast matrix with one row per pivot.
        entries: ``vec_id`` and ``vector``, with its ``pivot``, ``annulus``, ``distance`` and squared norm (``square``).
        annuli: the ``inner`` and ``outer`` radius and the maximum squared norm (``square``) of each annulus.
    """

    pivots: Broadcast
    entries: DataFrame
    annuli: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, annulus_rows: int = 2048, max_pivots: int = 4096
    ) -> PivotIndex:
        """Index every row that has a ``vec_id`` and an integer ``vector``. Shorter vectors are padded with zeros.

        Up to ``max_pivots`` pivots are fitted on a sample of eight rows per pivot. Sampling affects only performance,
        not the search results.
        """
        valid_df = materialise(_filter_valid_vectors(vectors))
        row_count, max_length = valid_df.agg(count("*"), F.max(size("vector"))).first()
        dimension = max_length or 1
        num_pivots = max(
            min(
                math.ceil(row_count / annulus_rows),
                max_pivots,
                MAX_PIVOT_VALUES // dimension,
            ),
            1,
        )
        sample = (
            valid_df.orderBy(xxhash64("vec_id"))
            .limit(num_pivots * _SAMPLE_PER_PIVOT)
            .toArrow()["vector"]
        )
        points = (
            _pad_vectors(sample.combine_chunks(), dimension)
            if row_count
            else np.zeros((1, dimension))
        )
        pivots = vectors.sparkSession.sparkContext.broadcast(
            _fit_centroids(points.astype(float), num_pivots)
        )

        @arrow_udf("pivot long, distance double, square double")
        def assign_pivots(batch: pa.Array) -> pa.Array:
            points = _pad_vectors(batch, dimension).astype(float)
            nearest = _find_nearest_pivots(points, pivots.value)
            distances = np.linalg.norm(points - pivots.value[nearest], axis=1)
            return arrays.to_struct_array(
                pivot=nearest, distance=distances, square=np.sum(points**2, axis=1)
            )

        assigned_df = materialise(
            valid_df.withColumn("key", assign_pivots("vector")).select(
                "vec_id", "vector", "key.*"
            )
        )
        sorted_df = assigned_df.repartitionByRange(
            "pivot", "distance", "vec_id"
        ).sortWithinPartitions("pivot", "distance")
        entries = materialise(
            sorted_df.withColumn(
                "annulus", expr(f"monotonically_increasing_id() div {annulus_rows}")
            )
        )
        annuli = aggregate_by_key(
            entries,
            _ANNULUS_KEY,
            inner=F.min("distance"),
            outer=F.max("distance"),
            square=F.max("square"),
        )
        return cls(pivots, entries, materialise(annuli))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id. Queries need ``vec_id`` and ``vector`` columns, and rows with a null in either are
        skipped. Entries with the query's own id are excluded. Duplicate entries are ranked separately, and duplicate
        queries each get their own results.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_queries = materialise(
            _filter_valid_vectors(queries).selectExpr(
                "monotonically_increasing_id() as query",
                "vec_id as query_id",
                "vector",
                "aggregate(vector, 0d, (total, value) -> total + pow(value, 2)) as own_square",
            )
        )
        unbounded_queries = valid_queries.withColumn("floor", lit(-math.inf))
        gap = greatest(col("inner") - col("distance"), col("distance") - col("outer"))
        home_annuli = self._reachable(unbounded_queries, nearest_only=True).groupBy(
            "query"
        )
        home_annuli = materialise(
            home_annuli.agg(
                F.min(struct(gap.alias("gap"), *_ANNULUS_KEY)).alias("home")
            ).select("query", "home.*")
        )
        initial_hits = materialise(self._hits(home_annuli, unbounded_queries, k))

        thresholds = initial_hits.groupBy("query").agg(
            when(count("*") >= k, F.min("score").cast("double")).alias("floor")
        )
        bounded_queries = materialise(
            valid_queries.join(thresholds, "query", "left").fillna(-math.inf, "floor")
        )
        other_annuli = self._reachable(bounded_queries, nearest_only=False).join(
            home_annuli, ["query", *_ANNULUS_KEY], "left_anti"
        )
        hits = initial_hits.union(
            self._hits(
                materialise(other_annuli.select("query", *_ANNULUS_KEY)),
                bounded_queries,
                k,
            )
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    def _reachable(self, queries: DataFrame, nearest_only: bool) -> DataFrame:
        """Pair each query with the annuli whose score upper bound meets its threshold (``floor``).

        With ``nearest_only``, consider only the annuli of the query's nearest pivot.
        """
        pivots = self.pivots
        pivot_stats = (
            self.annuli.groupBy("pivot")
            .agg(F.min("inner"), F.max("outer"), F.max("square"))
            .toArrow()
        )
        pivot_ids, *pivot_bounds = (column.to_numpy() for column in pivot_stats.columns)

        @arrow_udf("array<struct<pivot: long, distance: double>>")
        def find_candidate_pivots(
            vectors: pa.Array, query_sq_norms: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            results = []
            for start in range(0, len(vectors), _QUERIES_PER_TASK):
                chunk = slice(start, start + _QUERIES_PER_TASK)
                sq_norms = query_sq_norms[chunk].to_numpy()[:, None]
                points = _pad_vectors(vectors[chunk], pivots.value.shape[1])
                distances = _pivot_distances(points, sq_norms, pivots.value[pivot_ids])
                is_candidate = (
                    _score_upper_bound(np.maximum, distances, sq_norms, *pivot_bounds)
                    >= thresholds[chunk].to_numpy()[:, None]
                )
                if nearest_only:
                    is_candidate &= distances <= distances.min(
                        axis=1, keepdims=True, initial=math.inf
                    )
                candidates = arrays.to_struct_array(
                    pivot=pivot_ids[np.nonzero(is_candidate)[1]],
                    distance=distances[is_candidate],
                )
                results.append(
                    arrays.to_list_array(
                        candidates, arrays.lengths_to_offsets(is_candidate.sum(axis=1))
                    )
                )
            return pa.concat_arrays(results)

        query_pivots = queries.select(
            "query",
            "own_square",
            "floor",
            find_candidate_pivots("vector", "own_square", "floor").alias("at"),
        )
        annuli = query_pivots.select("query", "own_square", "floor", inline("at")).join(
            self.annuli, "pivot"
        )
        upper_bound = _score_upper_bound(
            greatest, *map(col, ("distance", "own_square", "inner", "outer", "square"))
        )
        return annuli.filter(upper_bound >= col("floor"))

    def _hits(self, probes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches per query and probed annulus. Hot annuli are salted into shards to limit skew."""
        pivots = self.pivots

        def search_annulus(shard_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _search_annulus(
                shard_queries,
                entries.sort_by("distance"),
                pivots.value[entries["pivot"][0].as_py()],
                k,
            )

        shard_counts = materialise(
            aggregate_by_key(
                probes, _ANNULUS_KEY, shards=ceil(count("*") / _QUERIES_PER_TASK)
            )
        )
        salted_queries = (
            probes.join(shard_counts, _ANNULUS_KEY)
            .join(queries, "query")
            .withColumn("shard", salt("query", "shards"))
        )
        entries = self.entries.join(shard_counts, _ANNULUS_KEY).withColumn(
            "shard", explode(all_salts("shards"))
        )
        salted_queries, entries = (
            df.drop("shards").groupBy(*_ANNULUS_KEY, "shard")
            for df in (salted_queries, entries)
        )
        cogrouped = salted_queries.cogroup(entries)
        return cogrouped.applyInArrow(
            search_annulus, "query long, query_id long, vec_id long, score long"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.filter(
        "vec_id is not null and forall(vector, value -> value is not null)"
    )


def _score_upper_bound(
    max_fn: Callable,
    distance: Numbers,
    query_sq_norm: Numbers,
    inner: Numbers,
    outer: Numbers,
    max_sq_norm: Numbers,
) -> Numbers:
    """Return an upper bound on the score from ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, with a margin for rounding error."""
    gap = max_fn(inner, distance) - distance + max_fn(outer, distance) - outer
    return (query_sq_norm + max_sq_norm - gap * gap) / 2 + 1e-6 * (
        query_sq_norm + max_sq_norm + distance * distance
    )


def _search_annulus(
    queries: pa.Table, entries: pa.Table, pivot: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches in an annulus sorted by distance.

    Rings are scanned in descending order of score upper bound, and pruned once the bound is below the query's threshold.
    """
    ids, distances, sq_norms = (
        entries[name].to_numpy() for name in ("vec_id", "distance", "square")
    )
    query_ids, query_sq_norms, thresholds = (
        queries[name].to_numpy() for name in ("query_id", "own_square", "floor")
    )
    points, query_vectors = (
        _pad_vectors(table["vector"].combine_chunks(), len(pivot))
        for table in (entries, queries)
    )
    # Matrix multiplication is much faster on doubles than on integers, and is exact while all sums stay below 2**53.
    if max(sq_norms.max(), query_sq_norms.max(initial=0)) < 2**52:
        points = points.astype(float)
        query_vectors = query_vectors.astype(float)

    ring_starts = np.arange(0, len(ids), _ROWS_PER_RING)
    ring_bounds = (
        distances[ring_starts],
        np.maximum.reduceat(distances, ring_starts),
        np.maximum.reduceat(sq_norms, ring_starts),
    )
    query_distances = _pivot_distances(
        query_vectors, query_sq_norms[:, None], pivot[None]
    )
    upper_bounds = _score_upper_bound(
        np.maximum, query_distances, query_sq_norms[:, None], *ring_bounds
    )
    top_scores = np.repeat(thresholds[:, None], k, axis=1)
    hits = [np.empty((3, 0), np.int64)]
    for rings in np.argsort(-upper_bounds, axis=1).T:
        is_active = upper_bounds[np.arange(len(rings)), rings] >= top_scores.min(axis=1)
        for ring in np.unique(rings[is_active]):
            active_idx = np.flatnonzero(is_active & (rings == ring))
            rows = slice(ring_starts[ring], ring_starts[ring] + _ROWS_PER_RING)
            scores = query_vectors[active_idx] @ points[rows].T
            is_candidate = query_ids[active_idx, None] != ids[rows]
            merged_scores = np.hstack(
                [top_scores[active_idx], np.where(is_candidate, scores, -math.inf)]
            )
            top_scores[active_idx] = np.partition(merged_scores, -k, axis=1)[:, -k:]
            query_idx, entry_idx = np.nonzero(
                is_candidate
                & (scores >= top_scores[active_idx].min(axis=1, keepdims=True))
            )
            hits.append(
                np.stack(
                    [
                        active_idx[query_idx],
                        ids[rows][entry_idx],
                        scores[query_idx, entry_idx].astype(np.int64),
                    ]
                )
            )

    query_idx, hit_ids, scores = np.hstack(hits)
    order = np.lexsort((hit_ids, -scores, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    query_keys = queries.select(["query", "query_id"]).take(query_idx[order])
    return query_keys.append_column("vec_id", pa.array(hit_ids[order])).append_column(
        "score", pa.array(scores[order])
    )


def _pad_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dimension``. Truncated components would only be multiplied by zeros."""
    values, offsets = arrays.flatten_lists(vectors)
    width = max(np.diff(offsets).max(initial=0), dimension)
    padded = np.zeros((len(vectors), width), np.int64)
    padded[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
    return padded[:, :dimension]


def _pivot_distances(
    points: np.ndarray, sq_norms: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        np.maximum(sq_norms - 2 * points @ pivots.T + np.sum(pivots**2, axis=1), 0)
    )


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _QUERIES_PER_TASK + 1)
    return np.concatenate(
        [
            np.argmin(np.sum(pivots**2, axis=1) - 2 * chunk @ pivots.T, axis=1)
            for chunk in chunks
        ]
    )


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_PIVOT_REFINEMENTS):
        nearest = _find_nearest_pivots(points, centroids)
        for cluster_id in np.unique(nearest):
            centroids[cluster_id] = points[nearest == cluster_id].mean(axis=0)
    return centroids
