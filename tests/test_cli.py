"""End-to-end CLI tests covering the store lifecycle."""

import pyarrow.parquet as pq
import pytest

from costlane.catalog.freight import DIRECT_EXPENSES, GOODS, TRANSFERS
from costlane.cli import main
from tests.support import one_by_one
from tests.support.builders import (
    make_block,
    body,
    make_direct_expense,
    create_package_log,
    make_row,
    build_state,
    tombstones,
    build_two_shipment_dataset,
    uid,
)


def _run_cli(*args):
    main([str(arg) for arg in args])


def _create_folder_with_file(path, filename, text):
    path.mkdir()
    (path / filename).write_text(text, encoding="utf-8")
    return path


def test_import_load_recalculate_stream_and_export(spark, tmp_path, capsys):
    store = tmp_path / "store"
    _run_cli(
        "import",
        store,
        one_by_one.write_state(
            tmp_path / "tables", build_state(build_two_shipment_dataset())
        ),
    )
    _run_cli(
        "load-files",
        store,
        _create_folder_with_file(
            tmp_path / "files", "first.json", body(tombstones(TRANSFERS, "t2"))
        ),
    )
    _run_cli("delete", store)
    create_package_log(
        spark, body(make_block(DIRECT_EXPENSES, make_direct_expense("d1", "t1", "60")))
    ).write.parquet(str(tmp_path / "log"))
    _run_cli("load", store, tmp_path / "log")
    _run_cli("recalculate", store, "2025-01-15", "2025-03-01")
    assert "|2025-03|    ok|" in capsys.readouterr().out

    input_dir = _create_folder_with_file(
        tmp_path / "inbox",
        "2.json",
        body(make_block(GOODS, make_row(id="a", amount="3"))),
    )
    _run_cli("stream", store, "mart", input_dir, "--json")
    _run_cli("status", store)
    assert "NULL" not in capsys.readouterr().out

    _run_cli("export", store, tmp_path / "export")
    mart = pq.read_table(
        tmp_path / "export" / "dm_goods_expense_alloc.parquet"
    ).to_pylist()
    expected = [(uid(good), amount) for good in "ab" for amount in (10, 20, 30)]
    assert sorted((row["goods_id"], row["amount"]) for row in mart) == expected

    goods_with_weights = make_block(
        GOODS,
        make_row(id="a", amount="3", weight=1),
        make_row(id="b", amount="3", weight=3),
    )
    create_package_log(spark, body(goods_with_weights), first_id=3).write.mode(
        "append"
    ).parquet(str(tmp_path / "log"))
    _run_cli(
        "load", store, tmp_path / "log", "--mart", "refresh", "--weight", "kilograms"
    )
    _run_cli("compact", store)
    weight_based_rows = spark.read.parquet(
        str(store / "dm_goods_expense_alloc")
    ).collect()
    assert sorted(row.amount for row in weight_based_rows) == [5, 10, 15, 15, 30, 45]

    _run_cli(
        "run", "control_totals", tmp_path / "export", "--output", tmp_path / "totals"
    )
    assert sorted(pq.read_table(tmp_path / "totals")["total"].to_pylist()) == [
        8,
        9,
        20,
        40,
        60,
    ]


def test_recalculate_rejects_start_date_after_end_date(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        _run_cli("recalculate", tmp_path, "2025-02-02", "2025-02-01")
    assert "after its end" in capsys.readouterr().err
