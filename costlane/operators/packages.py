"""Parse, route and validate upstream JSON packages.

A package body is an array of *blocks*, and a block is a source name with an array of rows. Validation rules
depend only on the package itself, so each package is validated within its own row: there is no shuffle, and the
same code runs on a stream. Source specs are embedded as a single literal, so the plan does not grow with the
number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    explode_outer,
    forall,
    from_json,
    get,
    isnull,
    length,
    lit,
    map_contains_key,
    nullif,
    octet_length,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from costlane.catalog.specs import SPARK_TYPES, Catalog, FieldType, Source
from costlane.functions import values
from costlane.functions.unusual_json import (
    INEXACT_NUMBER_PATTERN,
    is_within_max_depth,
    parse_blocks_fallback,
)
from costlane.functions.values import nested_literal, let

# JSON keys of a block.
NAME_KEY = "НаименованиеМетаданных"
ROWS_KEY = "Данные"

STATUS_OK = "ok"
STATUS_UNREADABLE = "unreadable"
LOAD_ORDER = ["package_id", "block_pos"]

_SOURCE_SPEC_TYPE = (
    "struct<table_name: string, scope_width: int, "
    "fields: array<struct<name: string, kind: string, json_key: string, max_length: int, key: boolean>>>"
)

_STATUS_MESSAGES = {
    STATUS_OK: "Accepted",
    STATUS_UNREADABLE: "The body is no JSON array of objects",
    "unknown_source": "The source is not declared",
    "not_a_list": "The rows are no array",
    "bad_row": "A row does not suit its table",
    "repeated_key": "A row repeats the key of an earlier one",
}

_NORMALISERS = {
    FieldType.UUID: values.as_uuid,
    FieldType.DATETIME: values.as_datetime,
    FieldType.INT: values.as_int,
    FieldType.DOUBLE: values.as_double,
    FieldType.MONEY: values.as_money,
    FieldType.BOOLEAN: values.as_boolean,
}


def with_blocks(packages: DataFrame) -> DataFrame:
    """Parse the body into ``_blocks``, an array of ``source_name`` and ``rows``; null unless it is an array of objects.

    The name is null unless it is a string, and the rows are null unless they are an array. Rows are kept as
    variants to preserve decimal precision. For ``outsized``, see :func:`parse_blocks_fallback`.
    """
    native_parser, fallback_parser = _get_parsers(packages.sparkSession.sparkContext)
    return packages.withColumn("_blocks", native_parser).withColumn(
        "_blocks", coalesce("_blocks", fallback_parser)
    )


@lru_cache(maxsize=1)
def _get_parsers(_context: SparkContext) -> tuple[Column, Column]:
    """Return Spark's native parser expression and a fallback that receives only the bodies left unparsed."""
    body = col("body")
    can_parse_natively = ~body.rlike(INEXACT_NUMBER_PATTERN) & is_within_max_depth(body)
    unparsed_body = when(isnull("_blocks"), body)
    return when(can_parse_natively, _parse_blocks(body)), parse_blocks_fallback(
        unparsed_body, NAME_KEY, ROWS_KEY
    )


def _parse_blocks(body: Column) -> Column:
    # The parser stops after one value and ignores trailing content. To detect that, parse the body as the first
    # element of an array and accept it only if the second element is its own hash.
    checksum = xxhash64(body)
    wrapped = try_parse_json(
        concat(lit("["), body, lit(","), checksum.cast("string"), lit("]"))
    )
    block_type = f"array<struct<`{NAME_KEY}`: variant, `{ROWS_KEY}`: array<variant>>>"
    elements = let(
        wrapped,
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == checksum,
            try_variant_get(parsed, "$[0]", block_type),
        ),
    )

    def build_block_struct(block: Column) -> Column:
        name = when(
            schema_of_variant(block[NAME_KEY]) == "STRING",
            block[NAME_KEY].cast("string"),
        )
        outsized = F.array().cast("array<map<string, string>>")
        return struct(
            name.alias("source_name"),
            block[ROWS_KEY].alias("rows"),
            outsized.alias("outsized"),
        )

    return let(
        elements,
        lambda blocks: when(
            forall(blocks, lambda block: block.isNotNull()),
            transform(blocks, build_block_struct),
        ),
    )


def lookup_source(source_name: Column, catalog: Catalog) -> Column:
    """Look up a source spec (``table_name``, ``scope_width``, ``fields``) by exact name; null if not found."""
    source_specs = {source.source_name: asdict(source) for source in catalog}
    return try_element_at(
        nested_literal(source_specs, f"map<string, {_SOURCE_SPEC_TYPE}>"), source_name
    )


def parse_row_entries(row: Column) -> Column:
    """Parse a row into a map of string values; null unless the row is a JSON object."""
    return row.try_cast("map<string, string>")


def resolve_field_key(entries: Column, field: Column) -> Column:
    """Return the field's JSON key if the row contains it, otherwise the field's name."""
    return when(
        map_contains_key(entries, field["json_key"]), field["json_key"]
    ).otherwise(field["name"])


def get_raw_value(entries: Column, field: Column) -> Column:
    """Return the raw string at :func:`resolve_field_key`. The key existence check is slow, so it runs last."""
    value_by_name = entries[field["name"]]
    return coalesce(
        entries[field["json_key"]],
        when(
            value_by_name.isNotNull() & ~map_contains_key(entries, field["json_key"]),
            value_by_name,
        ),
    )


def is_json_string(row: Column, key: Column) -> Column:
    """Check whether the row's value at ``key`` is a JSON string; null if the key is missing."""
    return schema_of_variant(row.try_cast("map<string, variant>")[key]) == "STRING"


def validate_row(row: Column, fields: Column) -> Column:
    """Return one cell per field, with its normalised ``value`` and ``fault``; null unless the row is an object.

    ``fault`` is the error code: ``bad_type``, ``null_key``, ``too_long`` or null.
    """

    def validate_field(entries: Column, field: Column) -> Column:
        def validate_raw_value(text: Column) -> Column:
            # Cast to a string, a nested value looks like a string containing JSON. Only the variant distinguishes them.
            is_nested = (text.startswith("{") | text.startswith("[")) & ~is_json_string(
                row, resolve_field_key(entries, field)
            )
            normalised = when(
                field["kind"] == FieldType.TEXT.value,
                when(~is_nested, values.blank_to_null(text)),
            )
            for field_type, normalise in _NORMALISERS.items():
                normalised = normalised.when(
                    field["kind"] == field_type.value, normalise(text)
                )
            return let(normalised, lambda value: _validate_cell(text, value, field))

        return let(get_raw_value(entries, field), validate_raw_value)

    return let(
        parse_row_entries(row),
        lambda entries: when(
            entries.isNotNull(),
            transform(fields, lambda field: validate_field(entries, field)),
        ),
    )


def build_primary_key(cells: Column, fields: Column) -> Column:
    """Encode a row's normalised primary key as one string; null if any part is null or has an invalid type."""
    key_parts = F.filter(cells["value"], lambda _, position: fields[position]["key"])
    return aggregate(
        key_parts,
        lit(""),
        lambda acc, part: concat(acc, octet_length(part), lit(":"), part),
    )


def judge_packages(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each package's ``body`` and add the result columns.

    * ``status``: ``ok``, ``unreadable``, or the error code of the first invalid block: ``unknown_source``,
      ``not_a_list``, ``bad_row`` or ``repeated_key``.
    * ``blocks``: the block count, null if the body is unreadable.
    * ``accepted_blocks`` and ``accepted_rows``: the block and row counts before the first invalid block.
    * ``accepted``: the accepted blocks, for :func:`accepted_rows`.
    * ``cause``: the first invalid block's ``block_pos`` and ``source_name``, the ``row_pos`` of its first invalid or
      duplicate row, and that row's ``bad_columns``.
    """
    validation = _get_validation_expr(catalog, packages.sparkSession.sparkContext)
    return (
        with_blocks(packages)
        .withColumn("verdict", validation)
        .select(*packages.columns, "verdict.*")
    )


def with_status_details(validated: DataFrame) -> DataFrame:
    """Flatten the ``cause`` struct of validated packages and add ``detail``, a status message for the sender."""
    detail = concat_ws(
        ", ",
        try_element_at(
            nested_literal(_STATUS_MESSAGES, "map<string, string>"), "status"
        ),
        concat(lit("block "), "block_pos"),
        concat(lit('source "'), "source_name", lit('"')),
        concat(lit("row "), "row_pos"),
        concat(lit("columns "), nullif("bad_columns", lit(""))),
    )
    return validated.select("*", "cause.*").drop("cause").withColumn("detail", detail)


def validate_for_sources(
    sources: Sequence[Source], packages: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add only ``accepted``, validating up to the last block that belongs to one of ``sources``.

    Later blocks cannot affect whether that block is accepted, so they are skipped.
    """
    source_names = [source.source_name for source in sources]

    def truncate_blocks(blocks: Column) -> Column:
        end_positions = transform(
            blocks,
            lambda block, index: when(
                block["source_name"].isin(source_names), index + 1
            ),
        )
        return F.slice(blocks, 1, zeroifnull(array_max(end_positions)))

    parsed = with_blocks(packages).withColumn(
        "_blocks", let(col("_blocks"), truncate_blocks)
    )
    validation = _get_validation_expr(catalog, packages.sparkSession.sparkContext)
    return parsed.select(*packages.columns, validation["accepted"].alias("accepted"))


def accepted_blocks(validated: DataFrame) -> DataFrame:
    """Return one row per accepted block of the validated packages, including empty blocks."""
    exploded = validated.select(
        "package_id", "received_at", _explode_with_position("accepted", "block")
    )
    return exploded.filter(col("block_pos").isNotNull()).select(
        *LOAD_ORDER, "received_at", "block.*"
    )


def accepted_rows(
    validated: DataFrame, sources: Sequence[Source] | None = None
) -> DataFrame:
    """Explode accepted blocks into rows with a common schema for all tables; see :func:`cast_to_source_schema`.

    ``values`` holds the normalised values in field order, and ``scope`` the first ``scope_width`` of them.
    """
    rows = _get_source_blocks(validated, sources).withColumn("values", explode("rows"))
    scope = F.slice("values", 1, col("scope_width")).alias("scope")
    return rows.select(*LOAD_ORDER, "received_at", scope, "values", "table_name")


def get_accepted_scopes(
    validated: DataFrame, sources: Sequence[Source] | None = None
) -> DataFrame:
    """Return one row per distinct ``scope`` in each accepted block, with the block's average ``rows_per_scope``."""
    # Deduplicate as JSON strings, because Spark would compare arrays pairwise.
    scopes = array_distinct(
        transform("rows", lambda row: to_json(F.slice(row, 1, col("scope_width"))))
    )
    return (
        _get_source_blocks(validated, sources)
        .withColumn("scopes", scopes)
        .withColumn("rows_per_scope", try_divide(size("rows"), size("scopes")))
        .select(
            *LOAD_ORDER,
            "table_name",
            "rows_per_scope",
            explode_outer("scopes").alias("scope"),
        )
        .filter("scope is not null")
        .withColumn("scope", from_json("scope", "array<string>"))
    )


def build_cast_exprs(source: Source) -> list[str]:
    """Build SQL expressions that cast the ``values`` array to the source's columns.

    The casts cannot fail on the source's own rows, but a filter may evaluate them on rows of other tables.
    """
    return [
        f"try_cast(`values`[{position}] as {SPARK_TYPES[field.kind]}) as `{field.name}`"
        for position, field in enumerate(source.fields)
    ]


def cast_to_source_schema(rows: DataFrame, source: Source) -> DataFrame:
    """Cast one source's accepted rows to its table schema, followed by ``package_id`` and ``block_pos``."""
    source_rows = rows.filter(f"table_name = '{source.table_name}'")
    return source_rows.selectExpr(
        *build_cast_exprs(source), "received_at as created_at", *LOAD_ORDER
    )


def explode_blocks(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per block, valid or not, of every readable package.

    The package's columns are followed by ``block_pos``, ``source_name``, ``rows``, ``outsized`` and, for a declared
    source, its ``table_name`` and ``fields``.
    """
    passthrough_columns = [name for name in packages.columns if name != "body"]
    return (
        with_blocks(packages)
        .select(*passthrough_columns, _explode_with_position("_blocks", "block"))
        .filter(col("block_pos").isNotNull())
        .withColumn("declared", lookup_source(col("block.source_name"), catalog))
        .select(
            *passthrough_columns,
            "block_pos",
            "block.*",
            "declared.table_name",
            "declared.fields",
        )
    )


def explode_validated_blocks(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Like :func:`explode_blocks`, with an ``accepted`` flag on each block."""
    validated = judge_packages(packages, catalog).select(
        *packages.columns, "accepted_blocks"
    )
    # With a plain comparison, the optimizer would infer a null check and revalidate each package to evaluate it.
    is_accepted = col("block_pos") < zeroifnull("accepted_blocks")
    return (
        explode_blocks(validated, catalog)
        .withColumn("accepted", is_accepted)
        .drop("accepted_blocks")
    )


def explode_rows(blocks: DataFrame) -> DataFrame:
    """Explode the row arrays of ``blocks`` with a declared source into ``row_pos`` and the variant ``row``."""
    exploded = blocks.filter(col("table_name").isNotNull()).select(
        "*", _explode_with_position("rows", "row")
    )
    return exploded.filter(col("row_pos").isNotNull()).drop("rows")


def _get_source_blocks(
    validated: DataFrame, sources: Sequence[Source] | None
) -> DataFrame:
    blocks = accepted_blocks(validated)
    if sources is None:
        return blocks
    return blocks.filter(
        col("table_name").isin(*(source.table_name for source in sources))
    )


def _explode_with_position(array: Column | str, name: str) -> Column:
    # With plain posexplode, the optimizer adds a filter on the array's size, which parses each body twice.
    return posexplode_outer(array).alias(f"{name}_pos", name)


@lru_cache(maxsize=8)
def _get_validation_expr(catalog: Catalog, _context: SparkContext) -> Column:
    """Return the validation expression, cached per Spark context because building it noticeably slows small batches."""
    return let(
        transform("_blocks", lambda block: _validate_block(block, catalog)),
        _build_validation_result,
    )


def _validate_cell(text: Column, value: Column, field: Column) -> Column:
    error_code = (
        when(value.isNotNull(), when(field["max_length"] < length(value), "too_long"))
        .when(~values.is_blank(text), "bad_type")
        .when(field["key"], "null_key")
    )
    return struct(value.alias("value"), error_code.alias("fault"))


def _validate_block(block: Column, catalog: Catalog) -> Column:
    def build_block_result(spec: Column, rows: Column) -> Column:
        has_invalid_row = exists(rows, _is_invalid_row)
        keys = transform(rows, lambda cells: build_primary_key(cells, spec["fields"]))
        error_code = (
            when(spec.isNull(), "unknown_source")
            .when(rows.isNull(), "not_a_list")
            .when(has_invalid_row, "bad_row")
            .when(array_size(array_distinct(keys)) < array_size(rows), "repeated_key")
        )
        contents = struct(
            spec["table_name"].alias("table_name"),
            spec["scope_width"].alias("scope_width"),
            transform(rows, lambda cells: cells["value"]).alias("rows"),
        )

        def with_error_details(code: Column) -> Column:
            invalid_pos = _first_true_index(transform(rows, _is_invalid_row))
            row_pos = when(code == "bad_row", invalid_pos).when(
                code == "repeated_key", let(keys, _first_duplicate_index)
            )
            return struct(
                code.alias("fault"),
                contents.alias("contents"),
                block["source_name"].alias("source_name"),
                row_pos.alias("row_pos"),
                when(
                    code == "bad_row",
                    _format_invalid_columns(get(rows, invalid_pos), spec["fields"]),
                ).alias("bad_columns"),
            )

        return let(error_code, with_error_details)

    def validate_against_spec(spec: Column) -> Column:
        rows = transform(block["rows"], lambda row: validate_row(row, spec["fields"]))
        return let(
            rows, lambda validated_rows: build_block_result(spec, validated_rows)
        )

    return let(lookup_source(block["source_name"], catalog), validate_against_spec)


def _is_invalid_row(cells: Column) -> Column:
    return cells.isNull() | exists(cells, lambda cell: cell["fault"].isNotNull())


def _format_invalid_columns(cells: Column, fields: Column) -> Column:
    names = zip_with(
        cells,
        fields,
        lambda cell, field: when(cell["fault"].isNotNull(), field["name"]),
    )
    return concat_ws(",", sort_array(names))


def _first_true_index(flags: Column) -> Column:
    return (array_position(flags, True) - 1).cast("int")


def _first_duplicate_index(keys: Column) -> Column:
    """Return the index of the first duplicate, which is where ``keys`` first differs from its deduplicated form."""
    return _first_true_index(
        zip_with(
            keys, array_distinct(keys), lambda key, distinct: ~key.eqNullSafe(distinct)
        )
    )


def _build_validation_result(blocks: Column) -> Column:
    errors = blocks["fault"]
    first_invalid = array_position(
        transform(errors, lambda error: error.isNotNull()), True
    )
    accepted_count = (
        when(first_invalid > 0, first_invalid - 1)
        .when(first_invalid == 0, array_size(blocks))
        .otherwise(0)
    )
    accepted = F.slice(blocks["contents"], 1, accepted_count.cast("int"))
    row_count = aggregate(
        accepted,
        lit(0).cast("bigint"),
        lambda acc, block: acc + array_size(block["rows"]),
    )
    status = (
        when(blocks.isNull(), STATUS_UNREADABLE)
        .when(first_invalid > 0, errors[first_invalid - 1])
        .otherwise(STATUS_OK)
    )
    block_pos = when(first_invalid > 0, first_invalid - 1).cast("int")
    cause_fields = (
        get(blocks, block_pos)[name].alias(name)
        for name in ("source_name", "row_pos", "bad_columns")
    )
    return struct(
        status.alias("status"),
        array_size(blocks).alias("blocks"),
        accepted_count.cast("int").alias("accepted_blocks"),
        coalesce(row_count, lit(0)).alias("accepted_rows"),
        accepted.alias("accepted"),
        struct(block_pos.alias("block_pos"), *cause_fields).alias("cause"),
    )
