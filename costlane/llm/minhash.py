"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, using MinHash LSH.

1. Compute a MinHash signature for each text. Texts with identical shingle sets are deduplicated into one node.
2. Bucket nodes by LSH band. Within each bucket, connect nodes with sufficiently similar signatures to form small
   clusters of candidate duplicates.
3. Only then shuffle the texts, once each, and verify the edges within each cluster against the full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    xxhash64,
)

from costlane.llm import arrays
from costlane.llm.components import assign_component_ids, find_star_components
from costlane.llm.frames import (
    with_lookup_columns,
    document_key,
    materialise,
    unique_column_name,
)
from costlane.llm.linking import find_spanning_edges
from costlane.llm.words import Words

_SHINGLE_BASE = 0xE7037ED1A0B428DB
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: words per shingle, after ASCII lowercasing. A shorter text forms a single shingle.
        similarity: the minimum Jaccard similarity required to link two documents.
        bands, band_size: the number of LSH bands and hashes per band. A pair with similarity ``s`` shares no bucket
            with probability ``(1 - s**band_size)**bands``: by default 5e-6 at 0.8, and below 1e-13 at 0.9.
        block_rows: the approximate number of bucket or cluster members on each side of a task's pairwise comparison.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 40
    band_size: int = 6
    block_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size, self.block_rows) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the similarity above 0 and at most 1"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = Words(texts, lower_ascii=True)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - widths + (widths > 0)
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        offsets = arrays.lengths_to_offsets(counts)
        hashes = arrays.rolling_hashes(
            words.hashes(), starts, starts + np.repeat(widths, counts), _SHINGLE_BASE
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = arrays.run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return arrays.mix64(hashes[unique_indices]), np.searchsorted(
            unique_indices, offsets
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's distinct shingle count, 128-bit set digest and signature (one byte per MinHash value)."""
        shingles, offsets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        shingles32 = shingles.astype(np.uint32)
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.minima), dtype=np.uint32
        )
        min_hashes = np.zeros((len(texts), self.minima), np.uint32)
        hashed = np.empty_like(shingles32)
        for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
            np.add(
                np.multiply(shingles32, multiplier, out=hashed), increment, out=hashed
            )
            min_hashes[non_empty, i] = np.minimum.reduceat(hashed, starts)
        digests = np.zeros((len(texts), 2), np.uint64)
        for half, values in enumerate([shingles, arrays.mix64(shingles)]):
            digests[non_empty, half] = np.add.reduceat(values, starts)
        row_offsets = np.arange(len(texts) + 1)
        return arrays.to_struct_array(
            n_shingles=np.diff(offsets),
            digest=arrays.to_binary_array(
                digests.view(np.uint8).ravel(), 16 * row_offsets
            ),
            signature=arrays.to_binary_array(
                arrays.mix64(min_hashes).astype(np.uint8).ravel(),
                self.minima * row_offsets,
            ),
        )

    def signatures_agree(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Flag pairs whose estimated similarity is at most five standard deviations below the threshold."""
        min_hashes = arrays.to_byte_buffer(signatures)[0].reshape(-1, self.minima)
        match_counts = np.bitwise_count(
            np.packbits(min_hashes[left, None] == min_hashes[right], axis=2)
        ).sum(axis=2)
        stddev = math.sqrt(self.minima * self.similarity * (1 - self.similarity))
        return match_counts >= math.floor(self.minima * self.similarity - 5 * stddev)

    def sets_agree(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Flag pairs whose exact Jaccard similarity meets the threshold, using an integer comparison.

        Intersection sizes are computed as a product of binary incidence matrices.
        """
        shingles, offsets = self.shingle_sets(texts)
        order = np.argsort(shingles)
        is_first = arrays.run_start_mask(shingles[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        rows = arrays.offsets_to_parent_indices(offsets)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1

        intersections = np.zeros((len(left), len(right)), np.int64)
        chunk_width = max(_MATRIX_CELLS // len(texts), 1)
        for start, end in pairwise(
            [
                *np.flatnonzero(arrays.run_start_mask(columns // chunk_width)),
                len(columns),
            ]
        ):
            incidence = np.zeros(
                (len(texts), columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[rows[start:end], columns[start:end] - columns[start]] = 1
            intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
        sizes = np.diff(offsets)
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return threshold.denominator * intersections >= threshold.numerator * (
            sizes[left, None] + sizes[right] - intersections
        )


def cluster_near_duplicates(
    docs_df: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (whether the row has that id).

    Null texts and texts without words have no shingles and no edges. Rows are matched on text alone, so duplicate
    rows get identical results. A row with a null id is clustered normally, but is never marked as kept.
    """

    def build_columns(member: Column) -> dict[str, Column]:
        component_id = coalesce(member["component_id"], col("doc_id").cast("long"))
        is_canonical = coalesce(component_id == col("doc_id"), lit(False))
        return {
            "n_shingles": member["n_shingles"],
            "component_id": component_id,
            "kept": is_canonical,
        }

    return with_lookup_columns(
        docs_df, document_key(), get_cluster_members(docs_df, minhash), build_columns
    )


def drop_near_duplicates(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the original rows that :func:`cluster_near_duplicates` marks as kept, deduplicated by document key."""
    key_col = unique_column_name(docs_df, "_key")
    canonical_df = (
        get_cluster_members(docs_df, minhash)
        .filter("doc_id = coalesce(component_id, doc_id)")
        .select(col("key").alias(key_col))
    )
    return (
        docs_df.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_df, key_col, "left_semi")
        .drop(key_col)
    )


def get_cluster_members(docs_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles`` and ``component_id`` (null if no shingles) per distinct document."""

    @arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [minhash.sketch(texts[batch]) for batch in arrays.iter_batch_slices(texts)]
        )

    keyed_df = docs_df.select(
        document_key().alias("key"), col("doc_id").cast("long"), "text"
    )
    sketches_df = materialise(
        keyed_df.withColumn("sketch", sketch_texts("text")).select(
            "key", "doc_id", "sketch.*"
        )
    )
    nodes_df = materialise(
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(struct("key", "signature")).alias("example"),
        )
        .select(
            "digest",
            "first_id",
            "example.*",
            monotonically_increasing_id().alias("node"),
        )
    )
    candidate_edges_df = find_spanning_edges(
        _get_bucket_members(nodes_df, minhash),
        minhash.signatures_agree,
        minhash.block_rows,
    )
    candidate_clusters_df = find_star_components(candidate_edges_df).join(
        nodes_df.select("node", "key"), "node"
    )
    texts_df = keyed_df.join(candidate_clusters_df, "key").selectExpr(
        "component as group", "node", "text as payload"
    )
    verified_edges_df = find_spanning_edges(
        texts_df.dropDuplicates(["node"]), minhash.sets_agree, minhash.block_rows
    )
    components_df = materialise(
        assign_component_ids(
            nodes_df.select("digest", "first_id", "node"), verified_edges_df
        ).select("digest", "component_id")
    )
    return (
        sketches_df.drop("signature")
        .distinct()
        .join(components_df, "digest", "left")
        .drop("digest")
    )


def _get_bucket_members(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the signatures in each LSH bucket with multiple nodes, deduplicating buckets with identical members."""
    band = explode(sequence(lit(1), lit(minhash.minima), lit(minhash.band_size))).alias(
        "band"
    )
    bucket = xxhash64("band", substring("signature", col("band"), minhash.band_size))
    banded_df = nodes_df.select("node", "signature", band).select(
        "node", bucket.alias("group")
    )
    buckets_df = banded_df.groupBy("group").agg(
        count("*").alias("size"),
        F.min("node").alias("leader"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    distinct_buckets_df = (
        buckets_df.filter("size > 1")
        .groupBy("size", "leader", "members")
        .agg(F.min("group").alias("group"))
    )
    return banded_df.join(distinct_buckets_df, "group", "left_semi").join(
        nodes_df.selectExpr("node", "signature as payload"), "node"
    )
