"""Small synthetic corpora and assertions shared by the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows_equal, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 \x00",
    "ÄÖ\u00a0üß 漢字 😀\ufeff",
    "x" * 3000,
]

# Column names that the operators use internally, and names that need quoting.
CLASHING_NAMES = (
    "key",
    "_key",
    "_fact",
    "_value",
    "node",
    "size",
    "copies",
    "start",
    "digest",
    "bucket",
    "term",
    "_ring",
    "_item",
    "_stripe",
    "_offset",
    "segment",
    "is_bad",
    "a.b c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate alphabetic words by mapping the digits of random numbers to letters."""
    digit_to_letter = str.maketrans("0123456789", "aeinostrlé")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, 10**9)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in (*CLASHING_NAMES, *output_columns)}
    )


def assert_adds_columns(
    operator: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    output_columns: list[str],
    expected: list,
) -> None:
    """Assert that the operator adds the expected columns, overwrites any of the same name and preserves the rest."""
    result_df = operator(with_clashing_columns(df, *output_columns))
    assert sorted(result_df.columns) == sorted(
        [*df.columns, *CLASHING_NAMES, *output_columns]
    )
    passthrough_values = [f"my {name}" for name in CLASHING_NAMES]
    columns = [
        col(f"`{name}`") for name in (*df.columns, *output_columns, *CLASHING_NAMES)
    ]
    actual = [
        tuple(map(_to_hashable, row))
        for row in collect_tuples(result_df.select(columns))
    ]
    assert sorted(actual, key=repr) == sorted(
        (tuple(map(_to_hashable, (*row, *passthrough_values))) for row in expected),
        key=repr,
    )


def assert_empty(df: DataFrame) -> None:
    assert_rows_equal(df, [])


def find_marked_spans(mask: Sequence[bool]) -> list[dict[str, int]]:
    return [
        {"start": run.start(), "end": run.end()}
        for run in re.finditer(b"\x01+", bytes(mask))
    ]


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[src]:
                components[member] = components[src]
    return [
        min((ids[n] for n in members if ids[n] is not None), default=None)
        for members in components
    ]


def _to_hashable(value: object) -> object:
    return repr(value) if isinstance(value, list) else value
