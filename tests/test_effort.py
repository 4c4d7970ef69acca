"""Tests that jobs produce correct results without unnecessary shuffles, sorts or writes."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

from costlane.catalog import freight
from costlane.catalog.mart import DIRECT, MART
from costlane.catalog.specs import Catalog
from costlane.functions import money
from costlane.models.anomalies import score_allocations
from costlane.operators.allocation import allocate
from costlane.operators.groups import assign_range_buckets
from costlane.operators.loading import compute_net_changes
from costlane.operators.packages import get_accepted_scopes, judge_packages
from costlane.operators.tombstones import deletions
from costlane.plans.load import load_packages
from costlane.plans.recover import recover_rejected_packages
from costlane.runtime import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    partitioned_writer,
    spool,
)
from costlane.sources.store import Store
from tests.support.builders import (
    make_block,
    body,
    make_direct_expense,
    create_df,
    create_package_log,
    make_row,
    make_scan,
    create_seeded_store,
    build_two_shipment_dataset,
    uid,
)
from tests.support.compare import assert_rows_equal
from tests.support.effort import is_broadcast, explain_plan, writes_to


def test_partitioned_writer_sets_max_open_files_unless_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(OPEN_FILES_SETTING, 0)
    for session in (default_session, configured_session):
        partitioned_writer(session.range(1), "id")
    assert [
        int(session.conf.get(OPEN_FILES_SETTING))
        for session in (default_session, configured_session)
    ] == [MAX_OPEN_FILES, 0]


def _create_mart_df(spark, *rows):
    """Build a mart DataFrame from (goods ID, department, category, month, amount) with a fixed type and registrar."""
    records = [
        ("kind", "r", *keys, datetime(2025, month, 1), Decimal(amount))
        for *keys, month, amount in rows
    ]
    return create_df(spark, MART.schema, records)


def test_large_shares_are_exact_without_try_multiply(spark):
    rng = Random(4)
    cases = [
        [rng.choice([-1, 1]) * rng.randrange(1, 10**digits) for digits in (14, 9, 15)]
        for _ in range(2000)
    ]
    cases += [
        [sign * (10**16 + 100 + offset), 10**9 + 7, 2 * (10**9 + 7)]
        for sign in (-1, 1)
        for offset in (-1, 0, 1)
    ]
    cases += [
        [0, 5, 7],
        [5, 0, 7],
        [100, 1, 2],
        [-100, 1, 2],
        [10**18 - 1, 10**18 - 1, 10**18],
    ]

    def compute_expected_share(amount, weight, total):
        share = Fraction(amount * weight, total * 100)
        return int(abs(share) + Fraction(1, 2)) * (100 if share > 0 else -100)

    df = create_df(
        spark,
        f"a long, w long, t {money.WHOLE}",
        [(a, w, Decimal(t)) for a, w, t in cases],
    )
    shares_df = df.withColumn("share", money.rounded_share(df.a, df.w, df.t, 100))
    assert_rows_equal(
        shares_df, [(*case, compute_expected_share(*case)) for case in cases]
    )
    assert "try_multiply" not in explain_plan(shares_df, "extended")


def test_direct_allocation_repartitions_by_goods_id_only_for_large_postings(
    spark, tmp_path, tiny_tasks
):
    # Bills in the same posting share a total weight, and any unallocated remainder is distributed equally.
    for bill_count, is_colocated, expected_shares in (
        (2, True, "3 5"),
        (3, False, "4.98 7.02"),
    ):
        tables = build_two_shipment_dataset()
        tables[freight.DIRECT_EXPENSES] += [
            make_direct_expense("d3", "t1", "4", registrar_type=str(n))
            for n in range(bill_count)
        ]
        mart_df = allocate(
            create_seeded_store(spark, tmp_path / str(bill_count), tables), [DIRECT]
        ).mart_rows()
        assert (
            "goods_id"
            not in explain_plan(mart_df).partition("Exchange")[2].splitlines()[0]
        ) == is_colocated
        assert_rows_equal(
            mart_df.select("amount"),
            zip([25, 75, 7, *map(Decimal, expected_shares.split())]),
        )


def _shuffles_after_anti_join(rows):
    return "Exchange" in explain_plan(rows).partition("LeftAnti")[0]


def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path, build_two_shipment_dataset())
    scans_df = store.read(freight.LOCATIONS)
    store.write(freight.LOCATIONS, scans_df)
    reposted_df = scans_df.filter(scans_df.goods_id == uid("a"))
    with writes_to(freight.LOCATIONS.table_name) as written_dfs:
        store.merge(
            freight.LOCATIONS, reposted_df, [reposted_df.select("registrar_id")]
        )
    assert_rows_equal(
        store.read(freight.LOCATIONS).select("goods_id"), zip(map(uid, "ac"))
    )
    assert list(map(_shuffles_after_anti_join, written_dfs)) == [False]


def test_first_merge_does_not_shuffle_seed_data(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path, build_two_shipment_dataset())
    with writes_to(freight.LOCATIONS.table_name) as written_dfs:
        store.merge(
            freight.LOCATIONS, None, [create_df(spark, "goods_id string", [[uid("b")]])]
        )
    scans_df = store.read(freight.LOCATIONS).select("goods_id", "month")
    assert_rows_equal(scans_df, [(uid("a"), "2025-01"), (uid("c"), "2025-02")])
    assert list(map(_shuffles_after_anti_join, written_dfs)) == [False]


def test_recovery_spools_validated_log_once_with_only_loaded_packages(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    log_df = create_package_log(
        spark,
        *(
            body(make_block(freight.COUNTRIES, make_row(id=label)))
            for label in ("loaded", "pending")
        ),
    )
    load_packages(
        store,
        log_df.filter("package_id = 1"),
        Catalog((freight.DEPARTMENTS, freight.DELETION_QUEUE)),
    )
    with writes_to("spool") as written_dfs:
        changes_df = recover_rejected_packages(
            store, log_df, Catalog((freight.COUNTRIES, freight.DELETION_QUEUE))
        )
    assert_rows_equal(
        changes_df.select("scope_id", "old_rows", "new_rows"), [(uid("loaded"), 0, 1)]
    )
    assert [df.count() for df in written_dfs if "accepted" in df.columns] == [1]


def test_latest_block_lookup_uses_one_row_per_block_and_scope(spark, tiny_tasks):
    first_block = make_block(
        freight.LOCATIONS,
        *(make_scan(f"t{i}", goods_label) for i in range(6) for goods_label in "abc"),
    )
    log_df = create_package_log(
        spark,
        body(first_block, make_block(freight.LOCATIONS)),
        body(make_block(freight.LOCATIONS, make_scan("t0", "d"))),
    )
    validated_df = spool(judge_packages(log_df, freight.FREIGHT_CATALOG))
    assert_rows_equal(
        get_accepted_scopes(validated_df).select("package_id", "rows_per_scope"),
        [(1, 3)] * 6 + [(2, 1)],
    )
    changes = compute_net_changes(validated_df, freight.FREIGHT_CATALOG)
    assert_rows_equal(
        changes.inserts(freight.LOCATIONS).select("goods_id"),
        zip(map(uid, "abc" * 5 + "d")),
    )
    assert changes.row_count == 16


def test_anomaly_scoring_does_not_spool_redundant_department_month_column(
    spark, tmp_path
):
    store = create_seeded_store(spark, tmp_path, build_two_shipment_dataset())
    mart_df = _create_mart_df(spark, (uid("a"), "x", "rent", 1, 5)).replace(
        "kind", DIRECT.label
    )
    with writes_to("spool") as written_dfs:
        assert_rows_equal(
            score_allocations(mart_df, store).select("cost", "is_anomaly"), [(5, False)]
        )
    assert ["department_month" in df.columns for df in written_dfs] == [False]


def test_rejects_filter_to_pools_missing_a_department_before_shuffle(spark, tmp_path):
    tables = build_two_shipment_dataset()
    tables[freight.WAREHOUSES].append(make_row(id="shed", country_id="origin"))
    tables[freight.TRANSFERS][1] |= make_row(out_warehouse_id="shed")
    rejects_df = allocate(create_seeded_store(spark, tmp_path, tables)).rejects()
    _, shuffle_marker, pre_shuffle_plan = explain_plan(rejects_df).rpartition(
        "REPARTITION_BY_NUM"
    )
    assert_rows_equal(
        rejects_df.select("goods_id", "amount", "reason"),
        [(uid("c"), cost, "no_department") for cost in (7, 9)],
    )
    assert shuffle_marker and "LeftSemi" in pre_shuffle_plan


def test_tombstone_broadcast_is_decided_per_table(spark, tiny_tasks):
    tombstones = [(uid(f"good {i}"), freight.GOODS.source_name) for i in range(9)]
    tombstones.append((uid("t1"), freight.TRANSFERS.source_name))
    pending_deletes = deletions(
        create_df(spark, "object_id string, name_metadata string", tombstones),
        freight.FREIGHT_CATALOG,
    )
    assert_rows_equal(pending_deletes.keys(freight.LOCATIONS)[0], [(uid("t1"),)])
    assert list(map(is_broadcast, pending_deletes.keys(freight.LOCATIONS))) == [True]
    assert list(map(is_broadcast, pending_deletes.keys(freight.GOODS))) == [False]
