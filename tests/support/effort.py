"""Helpers for inspecting Spark query plans and capturing writes."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def is_broadcast(rows: DataFrame) -> bool:
    return "strategy=broadcast" in explain_plan(rows, "extended")


@contextmanager
def writes_to(folder: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames that the ``with`` block writes to Parquet paths containing ``folder``."""
    original_parquet = DataFrameWriter.parquet
    written_dfs = []

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        if folder in path:
            written_dfs.append(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        yield written_dfs
