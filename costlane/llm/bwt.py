"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A BWT has one row per suffix, in sorted order, holding the symbol that precedes the suffix. A symbol is a byte value
plus one, or 0 for a string terminator. Terminators sort in string order and never compare equal, so no common prefix
extends past one. The merge follows Holt and McMillan (2014); as in Egidi and Manzini (2017), it skips rows that are
already in their final position and detects common prefixes while merging.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from costlane.llm.arrays import lengths_to_offsets, run_start_mask

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_SYMBOLS = 2**21 - 1
_SYMBOL_BITS = 9


class MergedBwt(NamedTuple):
    """Result of merging BWT shards. Rows are numbered consecutively across shards.

    Attributes:
        interleave: row indices in merged order. The relative order within each shard is preserved.
        shares_prefix: for each merged position, whether its suffix matches the previous one up to the merge depth.
        following: for each row, the row of the suffix that is one symbol shorter (the inverse LF mapping).
    """

    interleave: np.ndarray
    shares_prefix: np.ndarray
    following: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of one shard of strings and the row of each string's longest suffix."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    ranks = _compute_suffix_ranks(symbols)
    bwt = np.empty_like(symbols)
    bwt[ranks] = np.roll(symbols, 1)
    return bwt, ranks[offsets[:-1] + np.arange(len(offsets) - 1)]


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Merge BWT shards so that suffixes are sorted by their first ``depth`` symbols, without the original text.

    Rows whose suffixes match so far form a block. Each pass splits a block by the block ids of the suffixes that
    start either one symbol later or just after the matched prefix, so the merge takes about ``log2(depth)`` passes.
    Every shard is already sorted, so a pass only merges one sorted run per shard.
    """
    offsets = lengths_to_offsets(np.array([len(shard) for shard in shards]))
    next_rows = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(shards, offsets)
        ]
    )
    symbols = np.concatenate(shards)[next_rows]

    # The first pass packs as many symbols as fit in one key. Later passes double the depth or increment it.
    num_doublings = max(depth.bit_length() - 3, 0)
    passes = [
        step
        for bit in reversed(range(num_doublings))
        for step in ("double", "add")[: 1 + (depth >> bit & 1)]
    ]
    keys = symbols.astype(np.int64)
    last_symbols = symbols
    jump_rows = next_rows.copy()
    for _ in range((depth >> num_doublings) - 1):
        last_symbols = symbols[jump_rows] * (last_symbols != 0)
        keys = keys << _SYMBOL_BITS | last_symbols
        jump_rows = next_rows[jump_rows]
    interleave = np.argsort(keys, kind="stable")
    is_block_start = run_start_mask(keys[interleave]) | (last_symbols[interleave] == 0)
    block_ids = np.empty(len(symbols), np.int32)
    positions, rows = _settle(
        block_ids, np.arange(len(symbols)), interleave, is_block_start
    )

    for step in passes:
        is_unresolved = np.zeros(len(symbols), bool)
        is_unresolved[rows] = True
        rows = np.flatnonzero(is_unresolved)
        target_rows = (jump_rows if step == "double" else next_rows)[rows]
        keys = block_ids[rows].astype(np.int64) << 32 | block_ids[target_rows]
        jump_rows[rows] = jump_rows[target_rows]
        order = np.argsort(keys, kind="stable")
        rows = rows[order]
        is_run_start = run_start_mask(keys[order])
        interleave[positions], is_block_start[positions] = rows, is_run_start
        positions, rows = _settle(block_ids, positions, rows, is_run_start)
    return MergedBwt(interleave, ~is_block_start, next_rows)


def _compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the rank of each suffix in a shard (the inverse suffix array) by prefix doubling."""
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    depth = (63 - index_bits) // _SYMBOL_BITS
    padded = np.pad(symbols, (0, depth))
    keys = symbols.astype(np.int64)
    last_symbols = symbols
    for offset in range(1, depth):
        last_symbols = padded[offset : offset + size] * (last_symbols != 0)
        keys = keys << _SYMBOL_BITS | last_symbols
    ranks = np.empty(size, np.int64)
    positions = np.arange(size)
    suffixes = positions
    is_terminated = last_symbols == 0
    while len(positions):
        keys = np.sort(keys << index_bits | suffixes)
        suffixes = keys & (2**index_bits - 1)
        positions, suffixes = _settle(
            ranks,
            positions,
            suffixes,
            run_start_mask(keys >> index_bits) | is_terminated[suffixes],
        )
        keys = ranks[suffixes] << index_bits | ranks[suffixes + depth]
        depth = 2 * depth
    return ranks


def _settle(
    block_ids: np.ndarray,
    positions: np.ndarray,
    members: np.ndarray,
    is_block_start: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Set each member's block id to its block's start. Return the positions and members of non-singleton blocks."""
    block_ids[members] = np.maximum.accumulate(positions * is_block_start)
    unresolved = np.flatnonzero(~(is_block_start & np.roll(is_block_start, -1)))
    return positions[unresolved], members[unresolved]
