"""Tests for the compression codec of Parquet files written by jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from costlane.runtime import spool
from tests.support.builders import body


def _get_codecs(files):
    footers = map(pq.read_metadata, files)
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize(("chosen", "expected"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_intermediate_files_use_zstd_unless_session_configures_codec(
    spark, chosen, expected
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    assert _get_codecs(
        Path(urlparse(uri).path) for uri in spool(session.range(3)).inputFiles()
    ) == {expected}
