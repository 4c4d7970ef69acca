"""Sample from potentially overlapping sources to match target mixture weights.

Documents are aggregated by membership pattern: the set of sources they belong to. A minimum-cost flow allocates each
pattern's tokens to its sources. The pattern's documents are then laid out in seeded order on a ring (a circular range
of token offsets), and its sources are assigned consecutive segments. As a result, no document is repeated until every
document in its pattern has been sampled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from costlane.llm.flow import Pattern, solve_min_cost_flow
from costlane.llm.frames import materialise, unique_column_name

Source = str | None

# The flow is solved on the driver, so inputs with more patterns than this are rejected.
MAX_PATTERNS = 100_000

_RING_SEGMENT_TYPE = pa.struct(
    {"source": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RING_TYPE = pa.struct(
    {
        "pattern": pa.list_(pa.string()),
        "number": pa.int64(),
        "tokens": pa.int64(),
        "stripes": pa.int64(),
        "stretches": pa.list_(_RING_SEGMENT_TYPE),
    }
)


@dataclass(frozen=True)
class CorpusInventory:
    """Token and document counts per membership pattern, used to plan and sample corpus mixtures."""

    docs: DataFrame
    item: Column
    items: DataFrame
    tokens: dict[Pattern, int]
    documents: dict[Pattern, int]

    @classmethod
    def take(
        cls, docs_df: DataFrame, sources: Column, token_count: Column, seed: int = 0
    ) -> CorpusInventory:
        """Build an inventory of documents with a ``doc_id``, given their ``sources`` array and ``token_count``.

        A null array element is treated as a regular source. A null or empty array means no source, and a null or
        negative token count is treated as 0; such documents are never sampled.
        """
        pattern = array_sort(
            array_distinct(coalesce(sources.cast("array<string>"), array()))
        )
        item = struct(
            pattern.alias("pattern"),
            xxhash64(lit(seed), col("doc_id").cast("long")).alias("draw"),
            greatest(token_count.cast("long"), lit(0)).alias("size"),
        )
        items_df = materialise(docs_df.select(item.alias("item")).select("item.*"))
        counts = (
            items_df.groupBy("pattern")
            .agg(F.sum("size"), count("*"))
            .limit(MAX_PATTERNS + 1)
            .collect()
        )
        if len(counts) > MAX_PATTERNS:
            raise ValueError(
                f"more than {MAX_PATTERNS} combinations of sources; group the sources more coarsely"
            )
        counts.sort(key=lambda row: [*map(_source_sort_key, row.pattern)])
        tokens, documents = (
            {tuple(row.pattern): row[column] for row in counts} for column in (1, 2)
        )
        return cls(docs_df, item, items_df, tokens, documents)

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Token count per source, including shared tokens. Sources are sorted by code point, with null last."""
        sizes: Counter = Counter()
        for pattern, tokens in self.tokens.items():
            sizes.update(dict.fromkeys(pattern, tokens))
        return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}

    def targets(
        self, weights: Mapping[Source, float], budget: int, max_epochs: int = 3
    ) -> dict[Source, Fraction]:
        """Allocate a token budget by weight, redistributing any excess over ``max_epochs`` times a source's size."""
        if any(weight < 0 for weight in weights.values()) or budget < 0:
            raise ValueError("weights and budget must not be negative")
        sizes = self.source_sizes
        active_weights = {
            source: Fraction(weights[source]) for source in sizes if weights.get(source)
        }
        targets = dict.fromkeys(sizes, Fraction(0))
        remaining_weight = sum(active_weights.values())
        for source in sorted(
            active_weights, key=lambda source: sizes[source] / active_weights[source]
        ):
            targets[source] = min(
                budget * active_weights[source] / remaining_weight,
                Fraction(max_epochs * sizes[source]),
            )
            budget = budget - targets[source]
            remaining_weight = remaining_weight - active_weights[source]
        return targets

    def mix(
        self, targets: Mapping[Source, Fraction | float], max_epochs: int = 3
    ) -> DataFrame:
        """Return the documents with a ``taken_for`` array holding one source for each time the document is sampled.

        Each source is within one document per pattern of its target, unless overlapping sources together request more
        than ``max_epochs`` epochs can supply. Duplicate rows count as separate documents. The result is deterministic.
        """
        temp_cols = [
            unique_column_name(self.docs, name)
            for name in ("_ring", "_item", "_tie", "_stripe", "_offset")
        ]
        ring_col, item_col, tie_break_col, stripe_col, offset_col = temp_cols
        rings_df = broadcast(self._rings(targets, max_epochs).toDF(ring_col))
        pattern, sample_hash, token_count = (
            col(item_col)[name] for name in ("pattern", "draw", "size")
        )

        # Split a pattern's n documents into sqrt(n) stripes so both running sums have about sqrt(n) rows per window.
        def join_rings(df: DataFrame) -> DataFrame:
            return df.join(rings_df, pattern == col(ring_col)["pattern"], "left")

        stripe_id = shiftleft(col(ring_col)["number"], 32) + pmod(
            sample_hash, col(ring_col)["stripes"]
        )
        stripes = join_rings(self.items.select(struct("*").alias(item_col))).groupBy(
            stripe_id.alias("stripe")
        )
        stripe_offset = _exclusive_running_sum(
            col("size"), shiftright("stripe", 32), col("stripe")
        )
        offsets_df = stripes.agg(F.sum(token_count).alias("size")).select(
            "stripe", stripe_offset
        )

        row_hash = xxhash64(to_json(struct("*")))
        docs_df = join_rings(
            self.docs.withColumns({item_col: self.item, tie_break_col: row_hash})
        ).withColumn(stripe_col, stripe_id)
        doc_offset = col(offset_col) + _exclusive_running_sum(
            token_count, col(stripe_col), sample_hash, col(tie_break_col)
        )
        docs_df = docs_df.join(
            offsets_df.toDF(stripe_col, offset_col), stripe_col
        ).withColumn(offset_col, doc_offset + shiftright(token_count, 1))
        sampled_sources = when(
            token_count > 0, _assigned_sources(col(ring_col), col(offset_col))
        ).otherwise(array())
        return docs_df.withColumn("taken_for", sampled_sources).drop(*temp_cols)

    def _rings(
        self, targets: Mapping[Source, Fraction | float], max_epochs: int
    ) -> DataFrame:
        flow = solve_min_cost_flow(
            self.tokens,
            {source: round(target) for source, target in targets.items()},
            max_epochs,
        )
        rings = []
        for pattern_id, (pattern, tokens) in enumerate(self.tokens.items()):
            segments, end = [], 0
            for source in pattern:
                start = end
                end = end + flow.get((pattern, source), 0)
                segments.append((source, start, end))
            rings.append(
                (
                    pattern,
                    pattern_id,
                    tokens,
                    math.isqrt(self.documents[pattern]),
                    segments,
                )
            )
        return self.docs.sparkSession.createDataFrame(
            pa.table({"ring": pa.array(rings, _RING_TYPE)})
        )


def explode_samples(mixed_df: DataFrame) -> DataFrame:
    """Return one row for each time a document is sampled, with the corresponding source in ``taken_for``."""
    return mixed_df.withColumn("taken_for", explode("taken_for"))


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _exclusive_running_sum(
    value: Column, partition_by: Column, *order_by: Column
) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value


def _assigned_sources(ring: Column, midpoint: Column) -> Column:
    """Return an array listing each source once for every time its ring segment covers the document's midpoint."""

    def count_passes_before(position: Column) -> Column:
        return call_function(
            "div", position - midpoint + ring["tokens"] - 1, ring["tokens"]
        )

    def repeat_source(segment: Column) -> Column:
        num_passes = count_passes_before(segment["end"]) - count_passes_before(
            segment["start"]
        )
        return array_repeat(segment["source"], num_passes.cast("int"))

    return flatten(transform(ring["stretches"], repeat_source))
