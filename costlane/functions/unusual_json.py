"""Fallback JSON parser for the few package bodies that Spark rejects or would parse with precision loss.

Spark's parser fails on strings of over 20 million characters, on deep nesting and, unless the session is configured
otherwise, on duplicate keys. It also parses numbers with an exponent or over 38 digits as doubles.
"""

from __future__ import annotations

import json
from decimal import ROUND_05UP, Context, Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    map_filter,
    map_from_arrays,
    parse_json,
    to_variant_object,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

# Matches object values that Spark would parse as doubles. False positives cost time but do not affect the result.
INEXACT_NUMBER_PATTERN = r":\s*+-?(?:[\d.]{39}|[\d.]++[eE])"

# Spark accepts 1,000 levels but traverses them recursively, so fewer can overflow the stack and crash the executor.
_MAX_NESTING_DEPTH = 100
_NON_BRACKET_PATTERN = r'[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"'
_SHALLOW_JSON_PATTERN = (
    rf"(?:{_NON_BRACKET_PATTERN}|[\[{{]" * _MAX_NESTING_DEPTH
    + f"(?:{_NON_BRACKET_PATTERN})*+"
    + r"[\]}])*+" * _MAX_NESTING_DEPTH
)


def is_within_max_depth(text: Column) -> Column:
    """Check that brackets outside JSON strings are balanced and within the nesting limit for a variant."""
    return text.rlike(rf"\A{_SHALLOW_JSON_PATTERN}\z")


def parse_blocks_fallback(body: Column, name_key: str, rows_key: str) -> Column:
    """Parse a body into blocks of ``source_name`` and variant ``rows``; null unless it is a JSON array of objects.

    Duplicate keys keep their last value. A nested value that exceeds variant limits is replaced with an empty array.
    Its full text is stored in ``outsized``, which has one map per row; non-object rows use the empty string as the key.
    """

    # The UDF's helpers are all nested here so that executors do not need this package installed.
    def encode_utf8(string: str) -> bytes:
        return string.encode(errors="replace")

    def normalise_number(number: str) -> bytes:
        """Format a number so Spark parses it as a decimal. ROUND_05UP avoids double-rounding errors later on."""
        if not 1e-15 < abs(float(number)) < 1e15:
            return number.encode()
        context = Context(38, ROUND_05UP, Emin=0)
        return f"{context.normalize(Decimal(number)):f}".encode()

    def expand_container(container: list | dict) -> list:
        """Return the values of an array or object, interleaved with its brackets, keys and separators as bytes."""
        if isinstance(container, list):
            brackets, members = b"[]", [(b"", item) for item in container]
        else:
            brackets, members = b"{}", [
                (f"{json.dumps(key)}:".encode(), item)
                for key, item in container.items()
            ]
        parts = [part for prefix, item in members for part in (b",", prefix, item)]
        return [brackets[:1], *parts[1:], brackets[1:]]

    def serialise_json(value: object) -> str:
        output, stack = [], [value]
        while stack:
            part = stack.pop()
            if isinstance(part, (list, dict)):
                stack += reversed(expand_container(part))
            else:
                output.append(
                    part.decode() if isinstance(part, bytes) else json.dumps(part)
                )
        return "".join(output)

    def serialise_row(row: object) -> tuple:
        entries = (
            {encode_utf8(key): value for key, value in row.items()}
            if isinstance(row, dict)
            else None
        )
        keys, values = (
            (None, [row]) if entries is None else (list(entries), entries.values())
        )
        return keys, [
            (
                (encode_utf8(item), True)
                if isinstance(item, str)
                else (serialise_json(item), False)
            )
            for item in values
        ]

    def extract_block(block: dict) -> tuple:
        name = block.get(name_key)
        rows = block.get(rows_key)
        name = encode_utf8(name) if isinstance(name, str) else None
        return name, list(map(serialise_row, rows)) if isinstance(rows, list) else None

    def parse_body(text: str | None) -> list[tuple] | None:
        try:
            blocks = json.loads(
                text or "",
                parse_float=normalise_number,
                parse_int=normalise_number,
                parse_constant=int,
            )
        except (ValueError, RecursionError):
            return None
        is_object_array = isinstance(blocks, list) and all(
            isinstance(block, dict) for block in blocks
        )
        return list(map(extract_block, blocks)) if is_object_array else None

    value_type = pa.struct({"text": pa.string(), "is_string": pa.bool_()})
    row_type = pa.struct(
        {"keys": pa.list_(pa.string()), "values": pa.list_(value_type)}
    )
    blocks_type = pa.list_(
        pa.struct({"source_name": pa.string(), "rows": pa.list_(row_type)})
    )

    @arrow_udf(from_arrow_type(blocks_type))
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(map(parse_body, bodies.to_pylist()), blocks_type)

    return transform(parse_bodies(body), _convert_block)


def _convert_block(block: Column) -> Column:
    rows = block["rows"]
    return block.withField("rows", transform(rows, _row_to_variant)).withField(
        "outsized", transform(rows, _extract_oversized_values)
    )


def _try_parse_variant(text: Column) -> Column:
    return when(is_within_max_depth(text), try_parse_json(text))


def _value(value: Column) -> Column:
    # Only nested values can still exceed Spark's limits, and validation only needs to know that they are nested.
    parsed_value = coalesce(_try_parse_variant(value["text"]), parse_json(lit("[]")))
    return when(value["is_string"], value["text"].cast("variant")).otherwise(
        parsed_value
    )


def _row_to_variant(row: Column) -> Column:
    keys = row["keys"]
    values = transform(row["values"], _value)
    return when(keys.isNull(), values[0]).otherwise(
        to_variant_object(map_from_arrays(keys, values))
    )


def _extract_oversized_values(row: Column) -> Column:
    def get_oversized_text(value: Column) -> Column:
        return when(
            ~value["is_string"] & _try_parse_variant(value["text"]).isNull(),
            value["text"],
        )

    text_by_key = map_from_arrays(
        coalesce(row["keys"], array(lit(""))),
        transform(row["values"], get_oversized_text),
    )
    return map_filter(text_by_key, lambda _, text: text.isNotNull())
