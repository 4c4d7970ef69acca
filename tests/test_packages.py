"""Tests for package validation and type casting. The malformed payloads and values are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from costlane.catalog.freight import (
    DEPARTMENTS,
    DIRECT_EXPENSES,
    FREIGHT_CATALOG,
    GOODS,
)
from costlane.catalog.specs import Cascade, Field, FieldType, Source
from costlane.operators.packages import judge_packages, explode_blocks
from costlane.reports.feed import (
    parse_source_rows,
    find_resend_overwrites,
    find_validation_errors,
)
from tests.support.builders import (
    make_block,
    body,
    make_direct_expense,
    create_package_log,
    make_row,
    uid,
)
from tests.support.compare import assert_rows_equal, collect_tuples

VALID_BLOCK = make_block(DEPARTMENTS, make_row(id="east"), make_row(id="west"))
UNREADABLE_RESULT = ("unreadable", None, 0, 0)
INVALID_VALUE = object()

# Case name -> (payload, expected (status, blocks, accepted blocks, accepted rows)).
VALIDATION_CASES = {
    "no blocks": (" [ ]\n", ("ok", 0, 0, 0)),
    "no rows": (body(make_block(DEPARTMENTS), VALID_BLOCK), ("ok", 2, 2, 2)),
    "escapes and layout": (
        json.dumps([VALID_BLOCK], indent=2, sort_keys=True),
        ("ok", 1, 1, 2),
    ),
    "a key given twice": (
        body(VALID_BLOCK)[:-2] + ', "x": 1, "x": 2}]',
        ("ok", 1, 1, 2),
    ),
    "deep nesting": (
        body(VALID_BLOCK)[:-2] + ', "x": ' + "[" * 1100 + "]" * 1100 + "}]",
        ("ok", 1, 1, 2),
    ),
    "odd rows beside an exponent": (
        body(make_block(DEPARTMENTS, 1e30, None, "x") | {"x": 1e30}),
        ("bad_row", 1, 0, 0),
    ),
    "no number": (body(VALID_BLOCK | {"x": float("nan")}), UNREADABLE_RESULT),
    "null": (None, UNREADABLE_RESULT),
    "empty": ("", UNREADABLE_RESULT),
    "cut": (body(VALID_BLOCK)[:-1], UNREADABLE_RESULT),
    "text after the end": (body(VALID_BLOCK) + " x", UNREADABLE_RESULT),
    "two arrays": ("[],[]", UNREADABLE_RESULT),
    "extra bracket": ("[]]", UNREADABLE_RESULT),
    "an object": (json.dumps(VALID_BLOCK), UNREADABLE_RESULT),
    "JSON null": ("null", UNREADABLE_RESULT),
    "an array in a string": ('"[]"', UNREADABLE_RESULT),
    "a number among the blocks": (body(VALID_BLOCK, 1), UNREADABLE_RESULT),
    "a null among the blocks": (body(VALID_BLOCK, None), UNREADABLE_RESULT),
    "no name": (body(VALID_BLOCK, {}, VALID_BLOCK), ("unknown_source", 3, 1, 2)),
    "padded name": (
        body(VALID_BLOCK | {"НаименованиеМетаданных": "Товары "}),
        ("unknown_source", 1, 0, 0),
    ),
    "name before rows": (
        body({"НаименованиеМетаданных": 5, "Данные": 5}),
        ("unknown_source", 1, 0, 0),
    ),
    "rows as an object": (body(VALID_BLOCK | {"Данные": {}}), ("not_a_list", 1, 0, 0)),
    "rows in a string": (body(VALID_BLOCK | {"Данные": "[]"}), ("not_a_list", 1, 0, 0)),
    "row as a string": (
        body(make_block(DEPARTMENTS, json.dumps(make_row(id="x")))),
        ("bad_row", 1, 0, 0),
    ),
    "blank key": (body(make_block(DEPARTMENTS, {"id": " "})), ("bad_row", 1, 0, 0)),
    "longest text": (
        body(make_block(DEPARTMENTS, make_row(id="x", name="\U0001d11e" * 50))),
        ("ok", 1, 1, 1),
    ),
    "too long": (
        body(make_block(DEPARTMENTS, make_row(id="x", name="n" * 50 + " "))),
        ("bad_row", 1, 0, 0),
    ),
    "long but blank": (
        body(make_block(DEPARTMENTS, make_row(id="x", name=" " * 51))),
        ("ok", 1, 1, 1),
    ),
    "key in two cases": (
        body(make_block(DEPARTMENTS, make_row(id="z"), {"id": uid("z").upper()})),
        ("repeated_key", 1, 0, 0),
    ),
    "bad row before repeated key": (
        body(make_block(DEPARTMENTS, make_row(id="x"), make_row(id="x"), 1)),
        ("bad_row", 1, 0, 0),
    ),
    "time in two spellings": (
        body(
            make_block(
                DIRECT_EXPENSES,
                make_direct_expense("r", "t", "1"),
                make_direct_expense("r", "t", "2", "2025-01-15 10:00:00.000+05:00"),
            )
        ),
        ("repeated_key", 1, 0, 0),
    ),
    "keys that differ in a space": (
        body(
            make_block(
                DIRECT_EXPENSES,
                make_direct_expense("r", "t", "1"),
                make_direct_expense("r", "t", "1", registrar_type="bill "),
            )
        ),
        ("ok", 1, 1, 2),
    ),
}

# Goods table column -> {raw JSON literal: expected value after casting}.
CAST_CASES = {
    "barcode": {
        '" a "': " a ",
        '"\\t\\u00a0\\u3000"': None,
        "12": "12",
        "true": "true",
        '"[1]"': "[1]",
        "[1]": INVALID_VALUE,
    },
    "client_id": {
        f'"{uid("z").upper()}"': uid("z"),
        f'"{uid("z")}\\n"': INVALID_VALUE,
        '"' + "0" * 32 + '"': INVALID_VALUE,
        "{}": INVALID_VALUE,
    },
    "amount": {
        "12345678901234.5678": Decimal("12345678901234.5678"),
        '"-0.00005"': Decimal("-0.0001"),
        "0.000049999999999999999999": Decimal(0),
        "1.5e3": Decimal(1500),
        "1.23456789012345678E13": Decimal("12345678901234.5678"),
        "0.00004" + "9" * 39: Decimal(0),
        "9.9999999999999999E13": Decimal("99999999999999.9990"),
        "1e-50": Decimal(0),
        "99999999999999.99995": INVALID_VALUE,
        '"12,50"': INVALID_VALUE,
        '" 1"': INVALID_VALUE,
        '"NaN"': INVALID_VALUE,
        "true": INVALID_VALUE,
    },
    "weight": {
        "0.1": 0.1,
        '"1e-3"': 0.001,
        "1e400": INVALID_VALUE,
        '"Infinity"': INVALID_VALUE,
        '"1d"': INVALID_VALUE,
    },
    "place_number": {
        "2.0": 2,
        '"2e1"': 20,
        "-2147483648": -(2**31),
        "2147483648": INVALID_VALUE,
        "2.7": INVALID_VALUE,
        "false": INVALID_VALUE,
    },
    "is_mail": {
        "true": True,
        '"On"': True,
        "0": False,
        '"N"': False,
        "2": INVALID_VALUE,
        '" true"': INVALID_VALUE,
        '""': None,
    },
    "arrival_date": {
        '"0001-01-01T00:00:00"': datetime(1, 1, 1),
        '"2025-03-09 02:30:00.25-08:00"': datetime(2025, 3, 9, 2, 30, 0, 250_000),
        '"2025-02-29T00:00:00"': INVALID_VALUE,
        '"2025-01-01T24:00:00"': INVALID_VALUE,
        '"2025-01-01"': INVALID_VALUE,
        "2025": INVALID_VALUE,
    },
}


def _make_goods_body(*rows):
    return '[{"НаименованиеМетаданных": "Товары", "Данные": [' + ", ".join(rows) + "]}]"


@pytest.fixture(scope="module")
def verdicts(spark):
    validated_df = judge_packages(
        create_package_log(
            spark, *(payload for payload, _ in VALIDATION_CASES.values())
        ),
        FREIGHT_CATALOG,
    )
    return dict(
        zip(
            VALIDATION_CASES,
            collect_tuples(
                validated_df.select(
                    "status", "blocks", "accepted_blocks", "accepted_rows"
                )
            ),
        )
    )


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_package_validation_result(verdicts, case):
    assert verdicts[case] == VALIDATION_CASES[case][1]


@pytest.mark.parametrize("column", CAST_CASES)
def test_casts_json_values_to_column_type(spark, column):
    payload = _make_goods_body(
        *(f'{{"{column}": {literal}}}' for literal in CAST_CASES[column])
    )
    parsed_rows = collect_tuples(
        parse_source_rows(create_package_log(spark, payload), GOODS).select(
            column, "bad_values"
        )
    )
    assert (
        dict(
            zip(
                CAST_CASES[column],
                (
                    INVALID_VALUE if is_invalid else value
                    for value, is_invalid in parsed_rows
                ),
            )
        )
        == CAST_CASES[column]
    )


def test_string_over_twenty_million_characters_is_not_truncated(spark):
    log_df = create_package_log(
        spark, body(make_block(GOODS, make_row(id="a", barcode="x" * 20_100_000)))
    )
    assert_rows_equal(
        judge_packages(log_df, FREIGHT_CATALOG).select("status"), [("ok",)]
    )
    assert_rows_equal(
        parse_source_rows(log_df, GOODS).selectExpr("length(barcode)"), [(20_100_000,)]
    )


@pytest.mark.parametrize("is_allowed", ["true", "false"])
def test_duplicate_json_keys_keep_last_value_regardless_of_session_config(
    spark, is_allowed
):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", is_allowed)
    log_df = create_package_log(
        session, _make_goods_body('{"barcode": "first", "barcode": "last"}')
    )
    assert_rows_equal(parse_source_rows(log_df, GOODS).select("barcode"), [("last",)])


def test_json_key_takes_precedence_over_column_name_even_when_null(spark):
    payload = _make_goods_body(
        '{"barcode": "by name", "ШК": "by key"}',
        '{"ШК": null, "barcode": "x"}',
        '{"barcode": "y"}',
    )
    assert collect_tuples(
        parse_source_rows(create_package_log(spark, payload), GOODS).select("barcode")
    ) == [("by key",), (None,), ("y",)]


def test_reports_every_validation_error_with_raw_value(spark):
    invalid_block = make_block(DEPARTMENTS, 17, {"Ссылка": "nope", "Код": "c" * 51}, {})
    errors_df = find_validation_errors(
        create_package_log(spark, body({}, invalid_block)), FREIGHT_CATALOG
    )
    assert_rows_equal(
        errors_df.select("block_pos", "row_pos", "column_name", "fault", "raw_value"),
        [
            (1, 0, "", "not_an_object", "17"),
            (1, 1, "id", "bad_type", "nope"),
            (1, 1, "code", "too_long", "c" * 51),
            (1, 2, "id", "null_key", None),
        ],
    )


def test_both_parsers_quarantine_nested_values_without_truncation(spark):
    payloads, expected = [], []
    for nesting_pairs in (15, 499, 500, 800):
        nested_json = (
            '[1,{"a":' * nesting_pairs + '"core"' + ',"b":null}]' * nesting_pairs
        )
        raw_row = (
            f'{{"barcode":{nested_json},"id":"{uid("a")}","price":null,"weight":1000}}'
        )
        for weight in ("1000", "1e3"):
            payloads.append(
                _make_goods_body(raw_row.replace(":1000", f":{weight}"), nested_json)
            )
            expected += [
                (len(payloads), "bad_type", nested_json, raw_row),
                (len(payloads), "not_an_object", nested_json, nested_json),
            ]
    errors_df = find_validation_errors(
        create_package_log(spark, *payloads), FREIGHT_CATALOG
    )
    assert_rows_equal(
        errors_df.select("package_id", "fault", "raw_value", "raw_row"), expected
    )


@pytest.mark.parametrize(
    "opening",
    ["[", '["]",', r'["\"]\\",'],
    ids=["plain", "brackets in strings", "escapes"],
)
def test_deeply_nested_value_is_kept_as_text_to_avoid_stack_overflow(spark, opening):
    nested_json = opening * 400 + "1" + "]" * 400
    payloads = [
        _make_goods_body(f'{{"barcode":{nested_json},"weight":{weight}}}')
        for weight in ("1000", "1e3")
    ]
    blocks_df = explode_blocks(create_package_log(spark, *payloads), FREIGHT_CATALOG)
    result_df = blocks_df.selectExpr("to_json(rows[0])", "get(outsized, 0)['barcode']")
    assert_rows_equal(result_df, [('{"barcode":[],"weight":1000}', nested_json)] * 2)


def test_quarantined_values_are_not_truncated_at_any_depth_or_width(spark):
    values = ["[" * depth + "]" * depth for depth in range(1, 1_010)]
    values += ["[" + "[]," * 50_000 + "1]", json.dumps(['"[\\' * 50_000])]
    payloads = [
        _make_goods_body(f'{{"barcode":{value},"id":"{uid("a")}"}}') for value in values
    ]
    errors_df = find_validation_errors(
        create_package_log(spark, *payloads), FREIGHT_CATALOG
    )
    assert_rows_equal(
        errors_df.select("package_id", "raw_value"), list(enumerate(values, 1))
    )


def test_resent_package_overwrites_corrections_since_first_delivery(spark):
    correction = body(make_block(DEPARTMENTS, make_row(id="east", name="corrected")))
    validated_df = judge_packages(
        create_package_log(spark, body(VALID_BLOCK), correction, body(VALID_BLOCK)),
        FREIGHT_CATALOG,
    )
    overwrites_df = find_resend_overwrites(validated_df, [DEPARTMENTS]).drop(
        "table_name"
    )
    assert_rows_equal(
        overwrites_df, [(uid("east"), 3, 1, 2), (uid("west"), 3, 1, None)]
    )


def test_rejects_invalid_catalog_definitions():
    key_field = Field("id", FieldType.UUID, "Ссылка", key=True)
    note_field = Field("note", FieldType.TEXT, "Заметка")
    invalid_definitions = {
        "column twice": lambda: Source(
            "notes", "Заметки", (key_field, note_field, note_field)
        ),
        "part of its primary key": lambda: Source(
            "notes", "Заметки", (note_field, key_field)
        ),
        "needs a date": lambda: Source("notes", "Заметки", (key_field,), by_month=True),
        "plain identifiers": lambda: Source("my notes", "Заметки", (key_field,)),
        "declared twice": lambda: FREIGHT_CATALOG.with_sources(GOODS),
        "source that is not declared": lambda: FREIGHT_CATALOG.with_cascades(
            Cascade("Заметки", "ref_goods", "id")
        ),
        "column that is not declared": lambda: FREIGHT_CATALOG.with_cascades(
            Cascade("Товары", "ref_goods", "note")
        ),
    }
    for message, build_definition in invalid_definitions.items():
        with pytest.raises(ValueError, match=message):
            build_definition()
