"""Check each query on the package log against a sequential, pure-Python reference implementation."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from costlane.catalog.freight import (
    CATALOGUES,
    DIRECT_EXPENSES,
    FREIGHT_CATALOG,
    GOODS,
    LOCATIONS,
    HEADER_ONLY_DOCUMENTS,
    DELETION_QUEUE,
)
from costlane.catalog.specs import FieldType
from costlane.queries import allocation_sql, costs, feed, loading, mart
from tests.support import one_by_one
from tests.support.compare import assert_rows_equal, connect_to_tables, collect_tuples
from tests.support.one_by_one import (
    INVALID_VALUE,
    accepted_blocks,
    group_rows,
    summarize_scopes,
    get_table_rows,
    get_column_values,
)

DIRECT = "Прямые расходы"
GENERAL = "Общие расходы"


@pytest.fixture(scope="module")
def data_dir(request, data_dir, odd_dir):
    """Use the synthetic tables unless --tables is set. Their log is far dirtier than a real one."""
    return data_dir if request.config.getoption("--tables") else odd_dir


@pytest.fixture(scope="module")
def log(data_dir):
    return one_by_one.read_log(data_dir)


@pytest.fixture(scope="module")
def routed(log):
    """Return all blocks with a declared source and an array of rows, whether accepted or not."""
    return [
        block
        for package in log
        for block in package.blocks
        if block.source and block.sent is not None
    ]


@pytest.fixture(scope="module")
def stored(data_dir):
    return one_by_one.read_state(data_dir)


@pytest.fixture(scope="module")
def loaded(stored, log):
    return one_by_one.load_packages(stored, log)


@pytest.fixture(scope="module")
def replaced(stored, log):
    """Return the tables after all replacements, without applying tombstones."""
    return one_by_one.load_packages(stored, log, deleting=False)


@pytest.fixture(scope="module")
def old_mart(duck):
    return _query_mart_amounts(duck)


@pytest.fixture(scope="module")
def new_mart(loaded, tmp_path_factory):
    return _query_mart_amounts(
        connect_to_tables(
            one_by_one.write_state(tmp_path_factory.mktemp("loaded"), loaded)
        )
    )


def _query_mart_amounts(connection):
    """Return mart amounts keyed by expense type, registrar, goods ID, department, category and date."""
    return {
        row[:-1]: row[-1]
        for row in collect_tuples(
            connection.sql(allocation_sql.MART_ROWS).to_arrow_table()
        )
    }


def _format_month(timestamp):
    return timestamp.isoformat()[:7]


def _flatten_to_rows(mapping):
    return [
        (*key, *value) if isinstance(value, list) else (*key, value)
        for key, value in mapping.items()
    ]


def _diff_by_key(old, new):
    """Yield (key, change type, old value, new value) for each key whose value differs."""
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            yield key, change_type, old.get(key), new.get(key)


def _format_arrival_date(row):
    arrival_date = row["arrival_date"]
    return row | {
        "arrival_date": arrival_date and arrival_date.isoformat(" ", "seconds")
    }


def test_atomic_load(spark, data_dir, stored, log):
    expected = summarize_scopes(one_by_one.load_packages(stored, log, atomic=True))
    assert_rows_equal(loading.load_packages_atomic(spark, data_dir), expected)


def test_initial_load(spark, data_dir, log):
    expected = summarize_scopes(one_by_one.load_packages({}, log, deleting=False))
    assert_rows_equal(
        loading.first_load_folder(spark, data_dir), [row[:-1] for row in expected]
    )


def test_replay_rejected_packages(spark, data_dir, stored, loaded):
    def sum_amounts(rows):
        amounts = [
            row["amount"] for row in rows if isinstance(row.get("amount"), Decimal)
        ]
        return sum(amounts) if amounts else None

    catalog = loading.FREIGHT_WITH_CUSTOMS
    expected = []
    replayed = one_by_one.load_packages(
        stored, one_by_one.read_log(data_dir, catalog), catalog
    )
    for source in catalog:
        before, after = (
            group_rows(state.get(source.table_name, []), source.owner)
            for state in (loaded, replayed)
        )
        for owner in before.keys() | after.keys():
            old, new = before[owner], after[owner]
            old_counts, new_counts = (
                Counter(get_column_values(row, source.table.columns) for row in rows)
                for rows in (old, new)
            )
            if old_counts != new_counts:
                loaded_at = max((row["created_at"] for row in new), default=None)
                expected.append(
                    (
                        source.table_name,
                        *owner,
                        len(old),
                        len(new),
                        sum_amounts(old),
                        sum_amounts(new),
                        loaded_at,
                    )
                )
    assert expected
    assert_rows_equal(loading.replay_refused_packages(spark, data_dir), expected)


def test_client_receivables(spark, data_dir, loaded):
    sign_by_movement = {"Начисление": 1, "Скидка": -1, "Оплата": -1}
    sign_by_price_type = {
        row["id"]: sign_by_movement.get(row["movement_type"])
        for row in loaded["ref_price_types"]
    }
    client_by_goods = {row["id"]: row["client_id"] for row in loaded["ref_goods"]}
    entries = defaultdict(list)
    expected = []
    for row in loaded["reg_cost_and_payment_goods"]:
        sign = sign_by_price_type.get(row["price_type_id"])
        amount = one_by_one.cast_value(row["amount"], FieldType.MONEY)
        if sign and isinstance(amount, Decimal):
            entries[client_by_goods.get(row["goods_id"])].append(
                (row["date"], sign * amount)
            )
    for client_id, client_entries in entries.items():
        charged = sum(max(value, 0) for _, value in client_entries)
        credited = sum(max(-value, 0) for _, value in client_entries)
        aging_buckets = [0, 0, 0]
        remaining_credit = credited
        for charged_at, charge in sorted(
            entry for entry in client_entries if entry[1] > 0
        ):
            age_days = (loading.RECEIVABLES_AS_OF_DATE - charged_at.date()).days
            paid = min(charge, remaining_credit)
            aging_buckets[(age_days > 30) + (age_days > 60)] += charge - paid
            remaining_credit -= paid
        expected.append(
            (client_id, charged, credited, charged - credited, *aging_buckets)
        )
    assert_rows_equal(loading.client_receivables(spark, data_dir), expected)


def test_package_responses(spark, data_dir, log):
    def locate_first_error(block):
        if block.fault == "bad_row":
            row_errors = [
                one_by_one.get_row_errors(row, block.source) for row in block.sent
            ]
            return next(
                (position, ",".join(sorted(errors)))
                for position, errors in enumerate(row_errors)
                if errors
            )
        keys = (
            [get_column_values(row, block.source.key) for row in block.rows]
            if block.fault == "repeated_key"
            else []
        )
        return (
            next(
                (
                    position
                    for position, key in enumerate(keys)
                    if key in keys[:position]
                ),
                None,
            ),
            None,
        )

    expected = []
    for package in log:
        failures = [
            (block.position, block.name, *locate_first_error(block))
            for block in package.blocks[len(package.accepted) :][:1]
        ]
        block_count = len(package.blocks) if package.status == "ok" else None
        expected.append(
            (
                package.id,
                package.status,
                block_count,
                *(failures[0] if failures else [None] * 4),
            )
        )
    responses_df = feed.package_answers(spark, data_dir)
    assert_rows_equal(responses_df.drop("detail"), expected)
    assert all(
        detail and (name or "") in detail
        for name, detail in collect_tuples(responses_df.select("source_name", "detail"))
    )


def test_load_custom_source(spark, data_dir, stored):
    catalog = loading.FREIGHT_WITH_CUSTOMS
    expected = one_by_one.load_packages(
        stored, one_by_one.read_log(data_dir, catalog), catalog
    )
    assert_rows_equal(
        loading.load_custom_source(spark, data_dir),
        get_table_rows(expected, loading.CUSTOMS_DUTIES),
    )


def test_backfill_new_column(spark, data_dir, log, replaced):
    remarks = {}
    for block in accepted_blocks(log, GOODS):
        for raw_row, row in zip(block.sent, block.rows):
            remark = raw_row.get("Комментарий")
            remarks[row["id"]] = (
                remark if isinstance(remark, str) and remark.strip() else None
            )
    expected = [
        (row["id"], remarks.get(row["id"]), row["amount"])
        for row in replaced["ref_goods"]
    ]
    assert_rows_equal(loading.backfill_new_column(spark, data_dir), expected)


def test_upsert_goods(spark, data_dir, replaced):
    expected = [
        get_column_values(_format_arrival_date(row), GOODS.table.columns)
        for row in replaced["ref_goods"]
    ]
    assert_rows_equal(loading.upsert_goods(spark, data_dir), expected)


def test_upsert_catalogues(spark, data_dir, replaced):
    expected = [
        (source.table_name, row["id"], row.get("code"), row["name"], row["created_at"])
        for source in CATALOGUES
        for row in replaced[source.table_name]
    ]
    assert_rows_equal(loading.upsert_catalogues(spark, data_dir), expected)


def test_replace_direct_expenses(spark, data_dir, replaced):
    assert_rows_equal(
        loading.replace_direct_expenses(spark, data_dir),
        get_table_rows(replaced, DIRECT_EXPENSES),
    )


def test_replace_goods_locations(spark, data_dir, loaded):
    assert_rows_equal(
        loading.replace_goods_locations(spark, data_dir),
        get_table_rows(loaded, LOCATIONS),
    )


def test_replace_transfer_documents(spark, data_dir, replaced):
    links_by_transfer = group_rows(replaced["doc_link_goods_transfers"], "transfer_id")
    header_columns = [
        "id",
        "date",
        "number",
        "type_transfer",
        "out_warehouse_id",
        "in_warehouse_id",
        "created_at",
    ]
    expected = []
    for header in replaced["doc_transfers"]:
        link_timestamps = [
            link["created_at"] for link in links_by_transfer[(header["id"],)]
        ]
        expected.append(
            (
                *get_column_values(header, header_columns),
                len(link_timestamps),
                max(link_timestamps, default=None),
            )
        )
    assert_rows_equal(loading.replace_transfer_documents(spark, data_dir), expected)


def test_document_journal(spark, data_dir, loaded):
    expected = [
        (source.table_name, *row)
        for source in HEADER_ONLY_DOCUMENTS
        for row in get_table_rows(loaded, source)
    ]
    assert_rows_equal(loading.document_journal(spark, data_dir), expected)


def test_expense_change_feed(spark, data_dir, stored, loaded):
    tracked_columns = ["amount", "goods_doc_type", "route_id", "department_id"]
    before, after = (
        {
            get_column_values(row, DIRECT_EXPENSES.key): get_column_values(
                row, tracked_columns
            )
            for row in rows
        }
        for rows in (stored["reg_direct_expenses"], loaded["reg_direct_expenses"])
    )
    changes = _diff_by_key(before, after)
    expected = [
        (*key, change_type, old and old[0], new and new[0])
        for key, change_type, old, new in changes
    ]
    assert_rows_equal(loading.expense_change_feed(spark, data_dir), expected)


def test_payment_totals(spark, data_dir, replaced):
    movement_types = {
        row["id"]: row["movement_type"] for row in replaced["ref_price_types"]
    }
    payments = replaced["reg_cost_and_payment_goods"]
    entries = [
        row | {"movement": movement_types.get(row["price_type_id"])} for row in payments
    ]
    expected = []
    for key, rows in group_rows(entries, "goods_id", "movement").items():
        amounts = [row["amount"] for row in rows if row["amount"] is not None]
        reversal_count = sum(row["storno"] is True for row in rows)
        last_date = max(row["date"] for row in rows)
        expected.append(
            (
                *key,
                len(rows),
                reversal_count,
                sum(amounts) if amounts else None,
                last_date,
            )
        )
    assert_rows_equal(loading.goods_payment_totals(spark, data_dir), expected)


def test_validate_packages(spark, data_dir, log):
    expected = [
        (
            package.id,
            package.status,
            len(package.blocks) if package.readable else None,
            len(package.accepted),
            sum(len(block.sent) for block in package.accepted),
        )
        for package in log
    ]
    assert_rows_equal(feed.validate_packages(spark, data_dir), expected)


def test_route_blocks(spark, data_dir, log):
    expected = [
        (
            package.id,
            block.position,
            block.name,
            block.source and block.source.table_name,
            None if block.sent is None else len(block.sent),
            block.position < len(package.accepted),
        )
        for package in log
        for block in package.blocks
    ]
    assert_rows_equal(feed.route_blocks(spark, data_dir), expected)


def test_quarantine_bad_rows(spark, data_dir, routed):
    expected = [
        (
            block.package_id,
            block.position,
            position,
            column,
            block.source.table_name,
            error,
        )
        for block in routed
        for position, row in enumerate(block.sent)
        for column, error in one_by_one.get_row_errors(row, block.source).items()
    ]
    assert_rows_equal(
        feed.quarantine_bad_rows(spark, data_dir).drop("raw_value"), expected
    )


def test_duplicate_block_keys(spark, data_dir, routed):
    expected = []
    for block in routed:
        positions_by_key = defaultdict(list)
        for position, row in enumerate(block.sent):
            if isinstance(row, dict):
                key = get_column_values(
                    one_by_one.cast_row(row, block.source), block.source.key
                )
                positions_by_key[key].append(position)
        expected += [
            (
                block.package_id,
                block.position,
                positions[0],
                block.source.table_name,
                len(positions),
            )
            for key, positions in positions_by_key.items()
            if len(positions) > 1 and None not in key and INVALID_VALUE not in key
        ]
    assert_rows_equal(feed.repeated_block_keys(spark, data_dir), expected)


def test_parse_goods_rows(spark, data_dir, routed):
    expected = []
    for block in routed:
        for position, raw_row in enumerate(block.sent):
            if block.source == GOODS and isinstance(raw_row, dict):
                row = one_by_one.cast_row(raw_row, GOODS)
                invalid_fields = dict.fromkeys(
                    name for name, value in row.items() if value is INVALID_VALUE
                )
                values = _format_arrival_date(row | invalid_fields).values()
                expected.append(
                    (
                        block.package_id,
                        block.position,
                        position,
                        *values,
                        len(invalid_fields),
                    )
                )
    assert_rows_equal(feed.parse_goods_rows(spark, data_dir), expected)


def test_schema_drift(spark, data_dir, log, routed):
    drift_package_ids = defaultdict(list)
    for package in log:
        for block in package.blocks:
            if block.name is not None and not block.source:
                drift_package_ids["source", block.name, ""].append(package.id)
    for block in routed:
        declared_fields = {
            name
            for field in block.source.fields
            for name in (field.name, field.json_key)
        }
        for key in (
            key
            for row in block.sent
            if isinstance(row, dict)
            for key in row.keys() - declared_fields
        ):
            drift_package_ids["field", block.name, key].append(block.package_id)
    expected = [
        (*key, len(ids), len(set(ids)), min(ids), max(ids))
        for key, ids in drift_package_ids.items()
    ]
    assert_rows_equal(feed.schema_drift_report(spark, data_dir), expected)


def test_field_completeness_profile(spark, data_dir, log):
    counts_by_field = defaultdict(Counter)
    for block in accepted_blocks(log):
        for field in block.source.fields:
            counts = counts_by_field[block.source.table_name, field.name]
            for row in block.sent:
                value = one_by_one.get_raw_value(row, field)
                if value is None:
                    counts[
                        (
                            "null"
                            if field.json_key in row or field.name in row
                            else "missing"
                        )
                    ] += 1
                elif one_by_one.is_blank(value):
                    counts["blank"] += 1
                else:
                    counts["filled"] += 1
                    if field.kind == FieldType.MONEY:
                        counts["rounded"] += Decimal(value) != one_by_one.cast_value(
                            value, field.kind
                        )
    metrics = ["missing", "null", "blank", "filled", "rounded"]
    expected = [
        (*key, *get_column_values(counts, metrics))
        for key, counts in counts_by_field.items()
    ]
    assert_rows_equal(feed.field_fill_profile(spark, data_dir), expected)


def test_compact_change_log(spark, data_dir, log):
    versions_by_key = defaultdict(list)
    for block in accepted_blocks(log):
        if block.source != DELETION_QUEUE:
            for (owner,), rows in group_rows(block.rows, block.source.owner).items():
                versions_by_key[block.source.table_name, owner].append(
                    (block.package_id, block.position, len(rows))
                )
    expected = [
        (*key, *versions[-1], len(versions), sum(count for *_, count in versions[:-1]))
        for key, versions in versions_by_key.items()
    ]
    assert_rows_equal(feed.compact_change_log(spark, data_dir), expected)


def test_resend_effects(spark, data_dir, log):
    first_id_by_body, history = {}, defaultdict(list)
    for package in log:
        original_id = first_id_by_body.setdefault(package.body, package.id)
        for block in package.accepted:
            for row in block.rows if block.source != DELETION_QUEUE else ():
                history[block.source.table_name, row[block.source.owner]].append(
                    (package.id, original_id)
                )
    expected = [
        (
            *key,
            latest_id,
            duplicate_of,
            max(
                (
                    original_id
                    for _, original_id in earlier
                    if original_id > duplicate_of
                ),
                default=None,
            ),
        )
        for key, (*earlier, (latest_id, duplicate_of)) in history.items()
        if latest_id != duplicate_of
    ]
    assert_rows_equal(feed.resend_effects(spark, data_dir), expected)


def test_amount_history(spark, data_dir, stored, log):
    records = [row | {"package_id": None} for row in stored["ref_goods"]]
    for block in accepted_blocks(log, GOODS):
        records += [row | {"package_id": block.package_id} for row in block.rows]
    expected = []
    for (goods_id,), rows in group_rows(records, "id").items():
        change_rows = [
            next(group) for _, group in groupby(rows, lambda row: row["amount"])
        ]
        end_times = [*(row["created_at"] for row in change_rows[1:]), None]
        for version, (row, valid_to) in enumerate(zip(change_rows, end_times), start=1):
            expected.append(
                (
                    goods_id,
                    version,
                    row["amount"],
                    row["created_at"],
                    valid_to,
                    row["package_id"],
                )
            )
    assert_rows_equal(feed.goods_amount_history(spark, data_dir), expected)


def test_mart_after_load(spark, data_dir, new_mart):
    assert_rows_equal(
        mart.load_and_recalculate(spark, data_dir), _flatten_to_rows(new_mart)
    )


def test_replace_mart_slices(spark, data_dir, old_mart, new_mart):
    recalculated = {
        key: amount for key, amount in new_mart.items() if key[0] != GENERAL
    }
    replaced_slices = {(key[0], _format_month(key[-1])) for key in recalculated}
    unchanged = {
        key: amount
        for key, amount in old_mart.items()
        if (key[0], _format_month(key[-1])) not in replaced_slices
    }
    assert_rows_equal(
        mart.replace_mart_slices(spark, data_dir),
        _flatten_to_rows(unchanged | recalculated),
    )


def test_refresh_direct_allocation(spark, data_dir, old_mart, new_mart):
    expected = [
        (*key, *change)
        for key, *change in _diff_by_key(old_mart, new_mart)
        if key[0] == DIRECT
    ]
    assert_rows_equal(mart.refresh_direct_allocation(spark, data_dir), expected)


def test_all_changed_slices_are_reported_as_stale(spark, data_dir, old_mart, new_mart):
    changed_slices = {
        (_format_month(key[-1]), key[0]) for key, *_ in _diff_by_key(old_mart, new_mart)
    }
    assert changed_slices <= set(
        collect_tuples(mart.stale_mart_slices(spark, data_dir))
    )


def test_mart_restatement(spark, data_dir, old_mart, new_mart):
    totals = defaultdict(lambda: [0] * 6)
    for key in old_mart.keys() | new_mart.keys():
        old = old_mart.get(key, 0)
        new = new_mart.get(key, 0)
        is_added = key not in old_mart
        is_removed = key not in new_mart
        metrics = [
            is_added,
            is_removed,
            not is_added and not is_removed and old != new,
            old,
            new,
            new - old,
        ]
        group_key = _format_month(key[-1]), key[0], key[3]
        totals[group_key] = [
            total + value for total, value in zip(totals[group_key], metrics)
        ]
    assert_rows_equal(mart.mart_restatement(spark, data_dir), _flatten_to_rows(totals))


def test_goods_type_rollup(spark, data_dir, stored, replaced, old_mart):
    parents = {row["id"]: row["parent_id"] for row in replaced["ref_goods_types"]}
    goods_by_type = group_rows(stored["ref_goods"], "goods_type_id")
    direct_costs = Counter()
    for key, amount in old_mart.items():
        direct_costs[key[2]] += amount if key[0] == DIRECT else 0
    roots, subtrees = {}, defaultdict(list)
    for type_id in parents:
        path = [type_id]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        roots[type_id] = (None, None) if parent in path else (path[-1], len(path) - 1)
        for ancestor in path:
            subtrees[ancestor].append(type_id)
    expected = []
    for goods_type, subtree in subtrees.items():
        amounts = [
            direct_costs[row["id"]]
            for subtype_id in subtree
            for row in goods_by_type[(subtype_id,)]
        ]
        expected.append(
            (goods_type, *roots[goods_type], len(subtree), len(amounts), sum(amounts))
        )
    assert_rows_equal(costs.goods_type_cost_rollup(spark, data_dir), expected)
