"""Inject write failures to simulate an interrupted job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from costlane.catalog.specs import Source, Table
from costlane.sources.tables import resolve_table


@contextmanager
def stopped_at(declared: Source | Table, after_writes: int = 0) -> Iterator[None]:
    """Fail writes to the table once ``after_writes`` have succeeded, and assert that the ``with`` block raises."""
    original_parquet = DataFrameWriter.parquet
    attempts = count()

    def failing_write(writer: DataFrameWriter, path: str) -> None:
        if (
            f"/{resolve_table(declared).name}/" in f"{path}/"
            and next(attempts) >= after_writes
        ):
            raise InterruptedError("stopped by the test")
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        yield
