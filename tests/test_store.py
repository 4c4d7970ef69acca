"""Test that Store writes plain Parquet and rewrites only partitions with deleted or replaced rows."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from costlane import runtime
from costlane.catalog.freight import GOODS
from costlane.catalog.specs import MONTH_PARTITIONS, Table
from costlane.queries import allocation, mart
from costlane.sources.store import Store
from tests.support import one_by_one
from tests.support.builders import create_df, build_state, build_two_shipment_dataset
from tests.support.compare import assert_rows_equal

MONTHLY_TABLE = Table(
    "monthly", {"id": "int", "date": "timestamp_ntz"}, MONTH_PARTITIONS
)
WHOLE = Table("whole", MONTHLY_TABLE.columns)


def _create_monthly_df(spark, month_by_id):
    return create_df(
        spark,
        MONTHLY_TABLE.schema,
        [
            (key, month and datetime(2025, month, 1))
            for key, month in month_by_id.items()
        ],
    )


def _create_goods_df(spark, month_by_id):
    null_fields = [None] * (len(GOODS.fields) - 1)
    rows = [
        (key, *null_fields, datetime(2025, month, 1, tzinfo=UTC))
        for key, month in month_by_id.items()
    ]
    return create_df(spark, GOODS.table.schema, rows)


def _get_input_folders(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def _get_table_files(store, table_spec):
    return set(store.read(table_spec).inputFiles())


def _assert_parquet_ids(store, table, *expected_ids):
    assert_rows_equal(
        store.spark.read.parquet(store.folder.path_of(table.name)).select("id"),
        zip(expected_ids),
    )


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(MONTHLY_TABLE, _create_monthly_df(spark, {1: 1, 2: 2, 3: 3}))
    return store


@pytest.mark.parametrize("table", [MONTHLY_TABLE, WHOLE], ids=lambda table: table.name)
def test_parquet_reader_sees_only_current_rows_after_reruns(spark, store, table):
    updates_df = _create_monthly_df(spark, {5: 2, 6: 6})
    for _ in range(2):
        store.write(table, _create_monthly_df(spark, {4: 2, 5: None}))
    _assert_parquet_ids(store, table, 4, 5)
    for _ in range(2):
        store.merge(table, updates_df, [updates_df.select("id")])
    _assert_parquet_ids(store, table, 4, 5, 6)


def test_merge_drops_emptied_partition_without_rewriting_others(spark, store):
    _, *later_month_files = sorted(_get_table_files(store, MONTHLY_TABLE))
    updates_df = _create_monthly_df(spark, {1: 2})
    store.merge(MONTHLY_TABLE, updates_df, [updates_df.select("id")])
    assert_rows_equal(
        store.read(MONTHLY_TABLE).select("id", "month"),
        [(1, "2025-02"), (2, "2025-02"), (3, "2025-03")],
    )
    assert store.partitions(MONTHLY_TABLE) == {("2025-02",), ("2025-03",)}
    assert set(later_month_files) < _get_table_files(store, MONTHLY_TABLE)


def test_merge_inserts_after_deleting_all_rows(spark, store):
    store.merge(MONTHLY_TABLE, None, [store.read(MONTHLY_TABLE).select("id")])
    assert store.read(MONTHLY_TABLE).isEmpty() and store.read(
        MONTHLY_TABLE
    ).columns == ["id", "date", "month"]
    store.merge(MONTHLY_TABLE, _create_monthly_df(spark, {4: 4}), [])
    _assert_parquet_ids(store, MONTHLY_TABLE, 4)


def test_upsert_appends_new_goods_and_rewrites_only_updated_partitions(spark, store):
    def upsert(month_by_id):
        files_before = _get_table_files(store, GOODS)
        df = _create_goods_df(spark, month_by_id)
        store.merge(GOODS, df, [df.select("id")])
        return files_before - _get_table_files(store, GOODS)

    upsert({"january": 1, "february": 2})
    assert not any(upsert({f"new {number}": 3}) for number in range(20))
    assert {Path(file).parent.name for file in upsert({"january": 3})} == {
        "load_month=2025-01"
    }

    uncompacted_files = _get_table_files(store, GOODS)
    store.compact(GOODS)
    assert (
        len(_get_table_files(store, GOODS) - uncompacted_files) == 1
        and len(_get_table_files(store, GOODS)) == 3
    )
    _assert_parquet_ids(
        store,
        GOODS.table,
        "january",
        "february",
        *(f"new {number}" for number in range(20)),
    )


def test_partition_overwrite_preserves_other_seed_partitions(spark, store, tmp_path):
    seeded_store = Store(spark, str(tmp_path / "copy"), seed=store)
    seeded_store.write(
        MONTHLY_TABLE, _create_monthly_df(spark, {7: 1}), replacing={("2025-02",)}
    )
    _assert_parquet_ids(seeded_store, MONTHLY_TABLE, 3, 7)
    _assert_parquet_ids(store, MONTHLY_TABLE, 1, 2, 3)


@pytest.mark.parametrize("table", [MONTHLY_TABLE, WHOLE], ids=lambda table: table.name)
def test_failed_write_preserves_existing_rows(spark, store, table):
    store.write(table, _create_monthly_df(spark, {1: 1}))
    failing_df = spark.range(9).selectExpr(
        "int(if(id < 8, id, raise_error('lost'))) as id", "timestamp_ntz'2025' as date"
    )
    with pytest.raises(Exception, match="lost"):
        store.write(table, failing_df, clustered=True)
    _assert_parquet_ids(store, table, 1)


def test_append_ignores_uncommitted_files_from_killed_job(spark, store):
    _create_monthly_df(spark, {8: 1}).write.parquet(
        store.folder.path_of("monthly/_temporary/0/task_1_0001_m_000000/month=2025-01")
    )
    store.merge(MONTHLY_TABLE, _create_monthly_df(spark, {9: 1}))
    _assert_parquet_ids(store, MONTHLY_TABLE, 1, 2, 3, 9)


@pytest.mark.parametrize("run", [allocation.allocate_direct, mart.recalculate_period])
def test_missing_table_raises_file_not_found(spark, tmp_path, run):
    tables = {
        source: rows
        for source, rows in build_two_shipment_dataset().items()
        if source != GOODS
    }
    with pytest.raises(FileNotFoundError, match="ref_goods"):
        run(spark, str(one_by_one.write_state(tmp_path, build_state(tables))))


def test_added_column_is_null_for_existing_rows(store):
    evolved_table = Table(
        MONTHLY_TABLE.name,
        {**MONTHLY_TABLE.columns, "remark": "string"},
        MONTH_PARTITIONS,
    )
    assert_rows_equal(
        store.read(evolved_table).select("id", "remark"),
        [(1, None), (2, None), (3, None)],
    )


def test_temporary_spools_removes_only_spools_created_in_context(spark):
    (existing_folder,) = _get_input_folders(runtime.spool(spark.range(3)))
    with runtime.temporary_spools(spark):
        (temp_folder,) = _get_input_folders(
            *runtime.run_concurrently(spark, [lambda: runtime.spool(spark.range(3))])
        )
        assert temp_folder.exists()
    assert existing_folder.exists() and not temp_folder.exists()


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)
