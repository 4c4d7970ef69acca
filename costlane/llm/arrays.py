"""NumPy and Arrow helpers for code that runs on executors.

Nested lists are stored as flat values plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: long, end: long>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, base: int
) -> np.ndarray:
    """Compute Rabin-Karp hashes of ``values[start:end]`` modulo 2**64 using prefix sums. ``base`` must be odd."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_batch_slices(texts: pa.Array, target_bytes: int = 2**19) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` to limit memory use. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_indices = np.flatnonzero(run_start_mask(starts // target_bytes)).tolist()
    return (
        slice(start, end)
        for start, end in pairwise([*(split_indices or [0]), len(texts)])
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-list offsets of maximal runs of true values. Runs never cross list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the runs from :func:`find_true_runs` as ``SPANS_TYPE``, relative to the start of each list."""
    starts, ends, span_offsets = find_true_runs(mask, offsets)
    list_starts = offsets[offsets_to_parent_indices(span_offsets)]
    return to_list_array(
        to_struct_array(start=starts - list_starts, end=ends - list_starts),
        span_offsets,
    )
