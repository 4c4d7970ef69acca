"""Find near-duplicate embeddings by cosine similarity using cross-polytope LSH (Andoni et al., 2015).

Each hash randomly rotates a vector and returns the nearest signed axis. Several hashes form a table's bucket code.
A vector is assigned to one bucket per table and probes that bucket and the next closest ones. Candidates are verified
by matrix multiplication, in tiles for large buckets, and each task outputs only link counts and a spanning forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from costlane.llm import arrays
from costlane.llm.components import assign_component_ids, find_min_reachable
from costlane.llm.frames import (
    all_finite,
    with_lookup_columns,
    materialise,
    assign_tiles,
)
from costlane.operators.groups import aggregate_by_key

_ROTATION_ROUNDS = 3
_VALUES_PER_ROTATION = 2**17
_CALIBRATION_PAIRS = 1000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``tables`` hash tables, ``hashes`` hashes per bucket code and ``probes`` probes per table."""

    tables: int
    hashes: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, dimension: int, cosine: float, miss_rate: float
    ) -> CrossPolytopeLSH:
        """Choose enough buckets to separate unrelated vectors and enough tables to meet ``miss_rate`` at the threshold.

        Single-table recall is estimated from random pairs whose similarity is exactly ``cosine``.
        """
        dimension = max(dimension, 2)
        single_table = cls(
            1, math.ceil(math.log(16 * max(num_vectors, 1), 2 * dimension))
        )
        queries, orthogonal = np.random.default_rng(single_table.seed).normal(
            size=(2, _CALIBRATION_PAIRS, dimension)
        )
        queries = _normalise_rows(queries)
        orthogonal = _normalise_rows(
            orthogonal - queries * np.sum(queries * orthogonal, axis=1, keepdims=True)
        )
        neighbours = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        num_hits = np.count_nonzero(
            single_table.codes(queries)[:, 0]
            == single_table.codes(neighbours)[:, 0, :1]
        )
        table_miss_rate = (_CALIBRATION_PAIRS - num_hits + 1) / (_CALIBRATION_PAIRS + 2)
        return replace(
            single_table, tables=math.ceil(math.log(miss_rate, table_miss_rate))
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes indexed by vector, table and probe. The first probe is the vector's own bucket."""
        padding = (
            2 ** max(vectors.shape[1] - 1, self.probes, 15).bit_length()
            - vectors.shape[1]
        )
        columns = np.ascontiguousarray(
            np.pad(_normalise_rows(vectors), ((0, 0), (0, padding))).T, np.float32
        )
        shape = (self.tables, self.hashes, _ROTATION_ROUNDS, len(columns), 1)
        signs = np.random.default_rng(self.seed).choice(
            np.array([-1, 1], np.float32), shape
        )
        return np.stack(
            [self._best_buckets(columns, table_signs) for table_signs in signs], axis=1
        )

    def _best_buckets(self, columns: np.ndarray, rotations: np.ndarray) -> np.ndarray:
        """Combine each hash's nearest axes, keeping the codes with the smallest squared gaps to the top coordinates."""
        num_vectors = columns.shape[1]
        codes = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1))
        for signs in rotations:
            rotated = np.ascontiguousarray(rotate(columns, signs).T)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            values = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (values < 0)
            gaps = np.abs(values[:, :1]) - np.abs(values)
            codes = (codes[:, :, None] * 2 * len(columns) + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best_indices, axis=1)
            costs = np.take_along_axis(costs, best_indices, axis=1)
        return codes


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by alternating sign flips and fast Hadamard transforms. Length must be a power of two."""
    for round_signs in signs:
        columns = columns * (round_signs / math.sqrt(len(columns)))
        for level in range(len(columns).bit_length() - 1):
            halves = columns.reshape(2**level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def find_near_duplicate_vectors(
    df: DataFrame, cosine: float = 0.98, miss_rate: float = 1e-4, block_rows: int = 1024
) -> DataFrame:
    """Link rows with equal ``label`` and ``embedding`` cosine similarity of at least ``cosine``, in double precision.

    Adds ``n_links``, ``component_id`` (the component's minimum ``vec_id``) and ``kept`` (whether the row has that id).
    There are no false positives. Pairs at the threshold are missed with probability ``miss_rate``, closer ones far less.

    Rows are never linked if the label is null, or the vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows count separately and link to each other.
    Rows with a null id are linked as usual but never marked as kept. Results do not depend on ``block_rows``.
    """
    if not (0 < cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("cosine and miss_rate must lie between 0 and 1")
    vector = col("embedding").cast("array<double>")
    join_key = struct(
        xxhash64("label", vector).alias("one"),
        xxhash64(lit(1), vector, "label").alias("other"),
    )
    is_valid = (
        col("label").isNotNull()
        & all_finite(vector)
        & exists(vector, lambda value: value != 0)
    )
    distinct_df = materialise(
        df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(
            count("*").alias("copies"),
            F.min(col("vec_id").cast("long")).alias("first_id"),
        )
        .withColumns({"key": join_key, "node": monotonically_increasing_id()})
    )
    num_vectors, dimension = distinct_df.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    lsh = CrossPolytopeLSH.sized_for(num_vectors, dimension or 0, cosine, miss_rate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, lsh.probes, cosine)

    candidate_groups = _build_candidate_tiles(distinct_df, lsh, block_rows).groupBy(
        "table", "bucket", "tile"
    )
    matches_df = materialise(
        candidate_groups.applyInArrow(verify_tile, "node long, root long, links long")
    )
    lookup_df = assign_component_ids(
        distinct_df.drop("label", "embedding"), matches_df.select("node", "root")
    ).join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        component_id = coalesce(lookup_row["component_id"], col("vec_id").cast("long"))
        return {
            "n_links": zeroifnull(lookup_row["copies"] - 1)
            + zeroifnull(lookup_row["links"]),
            "component_id": component_id,
            "kept": coalesce(component_id == col("vec_id"), lit(False)),
        }

    return with_lookup_columns(
        df, when(is_valid, join_key), lookup_df, build_output_columns
    )


def _build_candidate_tiles(
    distinct_df: DataFrame, lsh: CrossPolytopeLSH, block_rows: int
) -> DataFrame:
    """Tile each bucket that has a candidate pair, with probing vectors on the left and bucket members on the right."""

    @arrow_udf("array<long>")
    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        (values, offsets), num_codes = (
            arrays.flatten_lists(embeddings),
            lsh.tables * lsh.probes,
        )
        codes = np.empty((len(embeddings), num_codes), np.int64)
        lengths = np.diff(offsets)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                indices,
                min(
                    math.ceil(len(indices) * length / _VALUES_PER_ROTATION),
                    len(indices),
                ),
            ):
                codes[rows] = lsh.codes(
                    values.to_numpy()[offsets[rows, None] + np.arange(length)]
                ).reshape(-1, num_codes)
        return arrays.to_list_array(
            codes.ravel(), num_codes * np.arange(len(codes) + 1)
        )

    hashed_df = materialise(
        distinct_df.select(
            "node",
            "label",
            "copies",
            "embedding",
            hash_vectors("embedding").alias("codes"),
        )
    )
    probes_df = hashed_df.selectExpr(
        "node", "xxhash64(label, size(embedding)) as space", "posexplode(codes)"
    ).selectExpr(
        "node",
        f"pos div {lsh.probes} as table",
        f"pos % {lsh.probes} = 0 as is_home",
        "xxhash64(space, col) as bucket",
    )
    buckets_df = aggregate_by_key(
        probes_df,
        ["table", "bucket"],
        has_pair=F.min("node") < F.max(when(col("is_home"), col("node"))),
        left_blocks=ceil(count("*") / block_rows),
        right_blocks=ceil(count_if("is_home") / block_rows),
    )
    probes_df = materialise(
        probes_df.join(
            buckets_df.filter("has_pair").drop("has_pair"), ["table", "bucket"]
        )
    )
    tiled_df = assign_tiles(probes_df, probes_df.filter("is_home")).join(
        hashed_df.drop("label"), "node"
    )
    return tiled_df.withColumn(
        "codes", F.slice("codes", 1, (col("table") * lsh.probes).cast("int"))
    )


def _verify_candidates(tile: pa.Table, num_probes: int, cosine: float) -> pa.Table:
    """Verify a tile's candidate pairs and return each linked node's link count and smallest connected node.

    A pair is counted only in the first table where its smaller node probes the larger node's bucket.
    """
    nodes, copies, is_left = (
        tile[name].to_numpy() for name in ("node", "copies", "is_left")
    )
    vectors = _rescale_vectors(arrays.to_matrix(tile["embedding"]))
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    similarities = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(squared_norms[left, None] * squared_norms[right])
    )
    src, dst = np.nonzero((similarities >= cosine) & (nodes[left, None] < nodes[right]))
    src = left[src]
    dst = right[dst]
    prev_codes = arrays.to_matrix(tile["codes"])
    for start in range(0, prev_codes.shape[1], num_probes):
        is_new = (
            prev_codes[src, start : start + num_probes] != prev_codes[dst, start, None]
        ).all(axis=1)
        src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    linked_rows = np.flatnonzero(link_counts)
    roots = find_min_reachable(nodes, src, dst)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "root": roots[linked_rows],
            "links": link_counts[linked_rows].astype(np.int64),
        }
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors to doubles near 1 so that squaring cannot overflow. Scaling by a power of two is exact."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
