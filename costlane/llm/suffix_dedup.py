"""Remove long duplicate byte substrings from a corpus by merging per-shard Burrows-Wheeler transforms (BWTs).

A single BWT over the whole corpus would shuffle every byte on each merge pass. To avoid this, the corpus is first
partitioned into bins that share no windows, and each bin's shards are merged independently:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *chunk*. An anchor that occurs once rules out a duplicate.
2. The remaining chunks are deduplicated, keeping a copy count, and binned by anchor.
3. A BWT is built for each shard, and each bin's BWTs are merged. Suffixes that share a window-length prefix form an
   interval in the merged order, which marks a duplicate if it represents at least two occurrences.

A very frequent anchor would skew its bin, so its chunks are split recursively using longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, collect_set, lit

from costlane.llm import arrays, bwt
from costlane.llm.frames import (
    with_lookup_columns,
    with_derived_columns,
    document_key,
    salt,
    materialise,
)
from costlane.operators.groups import aggregate_by_key

MAX_WINDOW_LENGTH = 2**16

_ANCHOR_BASE = 0xA0761D6478BD642F
_WINDOWS_PER_SCAN = 2**16
_WINDOWS_PER_CHUNK = 512
_SHARDS_PER_BIN = 2
_CHUNK_SCHEMA = "start long, size long, anchor long, sightings long, digest binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, bin_bytes: int = 2**18
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Adds ``n_bytes``, ``removed`` (maximal spans of UTF-8 offsets, end exclusive) and ``kept_bytes``, which may contain
    partial characters. All occurrences are removed, including overlapping ones. Matches never span documents.

    Null text is treated as empty. Every row counts regardless of its id, so duplicate rows match each other.
    ``bin_bytes`` is the approximate number of bytes a task merges at a time; it does not affect the result.
    """
    if not 1 <= length <= MAX_WINDOW_LENGTH:
        raise ValueError(f"length must be between 1 and {MAX_WINDOW_LENGTH}")

    @arrow_udf(f"n_bytes long, removed {arrays.SPANS_TYPE}, kept_bytes binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[part], spans[part])
                for part in arrays.iter_batch_slices(texts)
            ]
        )

    def build_columns(lookup: Column) -> dict[str, Column]:
        return {"removed": remove_spans_udf("text", lookup["repeats"])}

    strings = docs.select(
        document_key().alias("key"),
        lit(1).cast("long").alias("copies"),
        col("text").cast("binary").alias("data"),
    )
    duplicate_spans = _find_duplicate_spans(
        strings, length, math.ceil(length * 2 / 3), bin_bytes
    )
    spans_by_doc = materialise(
        duplicate_spans.groupBy("key").agg(
            collect_set(F.struct("start", "end")).alias("repeats")
        )
    )
    results = with_lookup_columns(docs, document_key(), spans_by_doc, build_columns)
    return with_derived_columns(
        results,
        col("removed"),
        lambda struct: {n: struct[n] for n in ("n_bytes", "removed", "kept_bytes")},
    )


def _find_duplicate_spans(
    strings: DataFrame, length: int, num_candidates: int, bin_bytes: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for each run of duplicate windows in ``data``, counting a row ``copies`` times.

    Each window's anchor is selected from ``num_candidates`` substrings. With a single candidate the anchor covers
    the whole window and has too few distinct chunks to cause skew.
    """
    chunks = _split_into_chunks(strings, length, num_candidates)
    anchor_counts = aggregate_by_key(
        chunks, ["anchor"], seen=F.sum(col("sightings") * col("copies"))
    )
    chunks = materialise(
        chunks.join(anchor_counts.filter("seen > 1"), "anchor", "left_semi")
    )

    unique_chunks = aggregate_by_key(
        chunks,
        ["anchor", "digest", "size"],
        copies=F.sum("copies"),
        at=F.min(F.struct("key", "start")),
    )
    is_skewed = (F.sum("size") > 4 * bin_bytes) & lit(num_candidates > 1)
    unique_chunks = materialise(
        unique_chunks.join(
            aggregate_by_key(unique_chunks, ["anchor"], crowded=is_skewed), "anchor"
        )
    )
    bytes_by_skew = dict(unique_chunks.groupBy("crowded").agg(F.sum("size")).collect())
    unique_chunks = _with_chunk_data(unique_chunks, strings)

    spans = _find_repeated_intervals(
        unique_chunks.filter("not crowded"),
        length,
        bytes_by_skew.get(False, 0) // bin_bytes + 1,
    )
    if True in bytes_by_skew:
        skewed_chunks = unique_chunks.filter("crowded").selectExpr(
            "digest as key", "copies", "data"
        )
        spans = spans.union(
            _find_duplicate_spans(
                skewed_chunks, length, math.ceil(num_candidates / 17), bin_bytes
            )
        )
    chunk_spans = chunks.selectExpr("digest", "key", "start as origin").join(
        materialise(spans), "digest"
    )
    return chunk_spans.selectExpr(
        "key", "origin + start as start", "origin + end as end"
    )


def _split_into_chunks(
    strings: DataFrame, length: int, num_candidates: int
) -> DataFrame:
    """Return one row per chunk with its position, anchor, anchor occurrence count and 128-bit content digest."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.to_byte_buffer(batch["data"])
            scan_starts = range(0, len(data) - length + 1, _WINDOWS_PER_SCAN)
            if scans := [
                _scan(data, offsets, scan_start, length, num_candidates)
                for scan_start in scan_starts
            ]:
                row_indices, starts, ends, anchors, anchor_counts = map(
                    np.concatenate, zip(*scans)
                )
                view = memoryview(data)
                digests = [
                    xxhash.xxh3_128_digest(view[start:end])
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_indices),
                        "copies": batch["copies"].take(row_indices),
                        "start": starts - offsets[row_indices],
                        "size": ends - starts,
                        "anchor": anchors.view(np.int64),
                        "sightings": anchor_counts,
                        "digest": pa.array(digests, pa.binary()),
                    }
                )

    key_type = strings.schema["key"].dataType.simpleString()
    return materialise(
        strings.mapInArrow(
            chunk_batches, f"key {key_type}, copies long, {_CHUNK_SCHEMA}"
        )
    )


def _scan(
    data: np.ndarray,
    offsets: np.ndarray,
    scan_start: int,
    length: int,
    num_candidates: int,
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end, anchor and anchor count of each chunk in the block of windows at ``scan_start``."""
    block = data[scan_start : scan_start + _WINDOWS_PER_SCAN + length - 1]
    anchor_length = length - num_candidates + 1
    hashes = arrays.rolling_hashes(
        block,
        slice(len(block) - anchor_length + 1),
        slice(anchor_length, None),
        _ANCHOR_BASE,
    )
    # Pack positions into the low hash bits. Every block uses the same bit count so that equal windows get the same anchor.
    position_bits = (_WINDOWS_PER_SCAN + length - 1).bit_length()
    min_hashes = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    # Start a new run where the anchor position changes, and where windows start or stop fitting within one string.
    is_run_start = arrays.run_start_mask(min_hashes)
    boundaries = np.concatenate([offsets, offsets - length + 1]) - scan_start
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(min_hashes))]] = True
    run_starts = np.flatnonzero(is_run_start)
    anchors = hashes[min_hashes[run_starts] & np.uint64(2**position_bits - 1)]
    starts = scan_start + run_starts
    ends = scan_start + np.append(run_starts[1:], len(min_hashes)) + length - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[row_indices + 1]
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    anchors = anchors[in_bounds]

    # Periodic text produces consecutive runs with the same anchor; merge them into one chunk.
    is_chunk_start = arrays.run_start_mask(anchors) | arrays.run_start_mask(row_indices)
    is_chunk_start |= arrays.run_start_mask(
        (starts - np.maximum.accumulate(starts * is_chunk_start)) // _WINDOWS_PER_CHUNK
    )
    first_runs = np.flatnonzero(is_chunk_start)
    anchor_counts = np.diff(first_runs, append=len(starts))
    return (
        row_indices[first_runs],
        starts[first_runs],
        ends[first_runs + anchor_counts - 1],
        anchors[first_runs],
        anchor_counts,
    )


def _with_chunk_data(unique_chunks: DataFrame, strings: DataFrame) -> DataFrame:
    """Attach each unique chunk's bytes, sliced from the source location in its ``at`` column."""
    passthrough_cols = ["anchor", "digest", "copies", "crowded"]

    def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.iter_batch_slices(batch["data"]):
                (data, offsets), (chunks, list_offsets) = arrays.to_byte_buffer(
                    batch["data"][part]
                ), arrays.flatten_lists(batch[1][part])
                starts = (
                    offsets[arrays.offsets_to_parent_indices(list_offsets)]
                    + chunks.field("start").to_numpy()
                )
                buffer, ends = data.tobytes(), starts + chunks.field("size").to_numpy()
                slices = pa.array(
                    [
                        buffer[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                )
                yield pa.record_batch(
                    [*map(chunks.field, passthrough_cols), slices],
                    [*passthrough_cols, "data"],
                )

    chunk = F.struct("at.start", "size", *passthrough_cols)
    chunks_by_key = unique_chunks.groupBy("at.key").agg(
        collect_list(chunk).alias("wanted")
    )
    sources = (
        strings.select("key", "data")
        .distinct()
        .join(chunks_by_key, "key")
        .select("data", "wanted")
    )
    return materialise(
        sources.mapInArrow(
            slice_chunks,
            unique_chunks.select(*passthrough_cols).schema.toDDL() + ", data binary",
        )
    )


def _find_repeated_intervals(
    pieces: DataFrame, length: int, num_bins: int
) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` for each run of duplicate windows in the deduplicated chunks."""

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _merge_bin(shards, length)

    sharded = pieces.select(
        salt("anchor", lit(num_bins)).alias("bin"),
        salt("digest", lit(_SHARDS_PER_BIN)).alias("shard"),
        *("digest", "copies", "data"),
    )
    shard_schema = "bin long, preceding binary, pieces array<struct<digest: binary, copies: long, size: long, row: long>>"
    shard_bwts = sharded.groupBy("bin", "shard").applyInArrow(
        _build_shard_bwt, shard_schema
    )
    return shard_bwts.groupBy("bin").applyInArrow(
        merge_shards, "digest binary, start long, end long"
    )


def _build_shard_bwt(pieces: pa.Table) -> pa.Table:
    """Build a shard's BWT as bytes. Each chunk's ``row`` field records the position of its end-of-string sentinel."""
    batch = pieces.combine_chunks().to_batches()[0]
    shards = []
    for part in arrays.iter_batch_slices(batch["data"], bwt.MAX_SHARD_SYMBOLS // 4):
        data, offsets = arrays.to_byte_buffer(batch["data"][part])
        symbols, rows = bwt.transform(data, offsets)
        chunks = arrays.to_struct_array(
            digest=batch["digest"][part],
            copies=batch["copies"][part],
            size=np.diff(offsets),
            row=rows,
        )
        packed = [(symbols - 1).astype(np.uint8).tobytes()]
        shard = {
            "bin": batch["bin"][:1],
            "preceding": packed,
            "pieces": arrays.to_list_array(chunks, np.array([0, len(rows)])),
        }
        shards.append(pa.table(shard))
    return pa.concat_tables(shards)


def _merge_bin(shards: pa.Table, length: int) -> pa.Table:
    data, offsets = arrays.to_byte_buffer(shards["preceding"].combine_chunks())
    chunks, list_offsets = arrays.flatten_lists(shards["pieces"].combine_chunks())
    first_rows = (
        chunks.field("row").to_numpy()
        + offsets[arrays.offsets_to_parent_indices(list_offsets)]
    )
    symbols = data.astype(np.uint16) + 1
    symbols[first_rows] = 0
    merged = bwt.merge(np.split(symbols, offsets[1:-1]), length)
    interval_by_row = np.empty(len(symbols), np.int32)
    interval_by_row[merged.interleave] = np.cumsum(
        ~merged.shares_prefix, dtype=np.int32
    )

    window_offsets = arrays.lengths_to_offsets(
        chunks.field("size").to_numpy() - length + 1
    )
    intervals = interval_by_row[
        _find_window_rows(first_rows, window_offsets, merged.following)
    ]
    occurrences = np.bincount(
        intervals, np.repeat(chunks.field("copies").to_numpy(), np.diff(window_offsets))
    )
    starts, ends, run_offsets = arrays.find_true_runs(
        occurrences[intervals] > 1, window_offsets
    )
    chunk_indices = arrays.offsets_to_parent_indices(run_offsets)
    starts = starts - window_offsets[chunk_indices]
    ends = ends - window_offsets[chunk_indices] + length - 1
    return pa.table(
        {
            "digest": chunks.field("digest").take(chunk_indices),
            "start": starts,
            "end": ends,
        }
    )


def _find_window_rows(
    first_rows: np.ndarray, offsets: np.ndarray, next_rows: np.ndarray
) -> np.ndarray:
    """Return the BWT row of each window's suffix by traversing all chunks in lockstep, ordered longest first."""
    counts = np.diff(offsets)
    order = np.argsort(-counts)
    rows = first_rows[order]
    output_starts = offsets[order]
    window_rows = np.empty(offsets[-1], np.int64)
    for step, num_active in enumerate(
        np.searchsorted(-counts[order], -np.arange(counts.max())).tolist()
    ):
        window_rows[output_starts[:num_active] + step] = rows[:num_active]
        rows = next_rows[rows[:num_active]]
    return window_rows


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    (data, offsets), (flat_spans, list_offsets) = arrays.to_byte_buffer(
        texts
    ), arrays.flatten_lists(spans)
    starts, ends = (
        flat_spans.field(name).to_numpy()
        + offsets[arrays.offsets_to_parent_indices(list_offsets)]
        for name in ("start", "end")
    )
    is_removed = arrays.interval_mask(starts, ends, len(data))
    kept_starts, kept_ends, run_offsets = arrays.find_true_runs(~is_removed, offsets)
    kept_bytes = arrays.to_binary_array(
        data[~is_removed],
        arrays.lengths_to_offsets(kept_ends - kept_starts)[run_offsets],
    )
    return arrays.to_struct_array(
        n_bytes=np.diff(offsets),
        removed=arrays.mask_to_spans(is_removed, offsets),
        kept_bytes=kept_bytes,
    )
