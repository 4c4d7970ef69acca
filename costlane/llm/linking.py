"""Connect matching members within groups of any size, without materialising all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    when,
)

from costlane.llm.components import find_min_reachable
from costlane.llm.frames import all_salts, salt, materialise, assign_tiles
from costlane.operators.groups import aggregate_by_key

# Takes payloads and left and right index arrays, and returns a boolean matrix of the left/right pairs that match.
Matcher = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

_BLOCK_BYTES = 2 * 2**20
_ROOTED_SCHEMA = (
    "root long, stray boolean, group long, node long, bytes long, blocks long"
)


def find_spanning_edges(
    members_df: DataFrame, matcher: Matcher, block_rows: int
) -> DataFrame:
    """Return edges that yield the same connected components as all matching pairs within each group.

    ``members_df`` has a ``group``, a ``node`` that is unique within it, and the ``payload`` to compare. Groups are
    split into blocks, and each group's leader (its minimum node) is replicated to every block. Members that reach the
    leader within their block are all connected, so a group of near duplicates takes linear work. Only the remaining
    members of multi-block groups, flagged as ``stray``, are then compared with the whole group, tile by tile.
    """

    def connect_block(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        indices = np.arange(len(block))
        roots = find_min_reachable(
            nodes,
            *np.nonzero(matcher(block["payload"].combine_chunks(), indices, indices)),
        )
        columns = {
            "root": roots,
            "stray": (roots != nodes.min()) & (block["blocks"].to_numpy() > 1),
            **{name: block[name] for name in ("group", "node", "bytes", "blocks")},
        }
        return pa.table(columns).filter(
            (nodes != nodes.min()) | (block["block"].to_numpy() == 0)
        )

    def connect_tile(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        is_left = tile["is_left"].to_numpy()
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)
        left_matches, right_matches = np.nonzero(
            matcher(tile["payload"].combine_chunks(), left, right)
        )
        merged_roots = find_min_reachable(
            roots, left[left_matches], right[right_matches]
        )
        return pa.table({"node": roots, "root": merged_roots}).filter(
            roots != merged_roots
        )

    members_df = materialise(
        members_df.selectExpr(
            "group", "node", "payload", "bigint(octet_length(payload)) as bytes"
        )
    )
    groups_df = aggregate_by_key(
        members_df, ["group"], leader=F.min("node"), blocks=_block_count(block_rows)
    )
    block_ids = when(col("node") == col("leader"), all_salts("blocks")).otherwise(
        array(salt("node", "blocks"))
    )
    blocks = members_df.join(groups_df, "group").withColumn("block", explode(block_ids))
    # Group by a struct to force a shuffle. Grouping by both columns would leave a group's blocks in one join partition.
    blocks = blocks.groupBy(struct("group", "block"))
    roots_df = materialise(blocks.applyInArrow(connect_block, _ROOTED_SCHEMA))
    edges_df = roots_df.select("node", "root")
    if roots_df.filter("stray").isEmpty():
        return edges_df

    block_counts_df = aggregate_by_key(
        roots_df.filter("stray"),
        ["group"],
        left_blocks=_block_count(block_rows),
        right_blocks=F.max("blocks"),
    )
    unresolved_df = roots_df.join(block_counts_df, "group").drop("bytes", "blocks")
    tiles = (
        assign_tiles(unresolved_df.filter("stray"), unresolved_df)
        .join(members_df, ["group", "node"])
        .groupBy("group", "tile")
    )
    return edges_df.union(tiles.applyInArrow(connect_tile, "node long, root long"))


def _block_count(block_rows: int) -> Column:
    required_blocks = greatest(count("*") / block_rows, F.sum("bytes") / _BLOCK_BYTES)
    return least(ceil(required_blocks), count("*"))
