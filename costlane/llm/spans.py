"""Column expressions that find, remove and replace text spans, in time nearly linear in the text length.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from costlane.functions.values import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative longs, doubling the stride at each step."""

    def scan_step(acc: Column, level: Column) -> Column:
        zeros = array_repeat(lit(0).cast("long"), F.pow(2, level).cast("int"))
        shifted = F.slice(concat(zeros, acc), 1, size(acc))
        return zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each leftmost non-overlapping regex match. Matches must not be empty."""

    def make_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap).cast("long") + length(value)
        )
        return when(
            size(matches) > 0,
            zip_with(matches, prefix_scan(lengths, operator.add), make_span),
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def gaps(text: Column, spans: Column) -> Column:
    """Return the ``start`` and ``value`` of the uncovered text before each span and after the last one.

    Spans must be sorted and may overlap. Gaps never include text covered by a span.
    """
    starts = prefix_scan(
        array_prepend(transform(spans, lambda span: span["end"]), lit(0).cast("long")),
        greatest,
    )
    ends = array_append(
        transform(spans, lambda span: span["start"]), length(text).cast("long")
    )

    # Slice fixed-width UTF-32, since UTF-8 would have to be scanned from the start for every gap.
    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(
                utf32_text,
                (4 * start + 1).cast("int"),
                (4 * greatest(end - start, lit(0))).cast("int"),
            )
            value = decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")
            return struct(start.alias("start"), value.alias("value"))

        return zip_with(starts, ends, extract_gap)

    return let(encode(text, "UTF-32"), extract_gaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Spans must be sorted."""

    def append_replacement(gap: Column, span: Column) -> Column:
        return concat_ws("", gap["value"], when(span.isNotNull(), replacement(span)))

    return array_join(zip_with(gaps(text, spans), spans, append_replacement), "")
