"""Reports on the upstream feed: routing, validation errors, schema drift and record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    max_by,
    nullif,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from costlane.catalog.freight import GOODS
from costlane.catalog.specs import Catalog, FieldType, Source
from costlane.functions.money import PLACES
from costlane.functions.months import month_label
from costlane.functions.values import exceeds_scale, is_blank, let
from costlane.operators.changes import get_matching_rows, drop_matching_rows
from costlane.operators.groups import (
    running_max,
    running_sum,
    union_all,
    with_preceding_aggregates,
    with_totals,
)
from costlane.operators.loading import NetChanges
from costlane.operators.packages import (
    LOAD_ORDER,
    accepted_rows,
    validate_row,
    explode_validated_blocks,
    resolve_field_key,
    build_primary_key,
    parse_row_entries,
    explode_blocks,
    explode_rows,
    get_raw_value,
    cast_to_source_schema,
    build_cast_exprs,
)
from costlane.runtime import materialize, spool
from costlane.sources.tables import TableReader


def block_routes(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the target table and acceptance status of each block in every parseable package."""
    return explode_validated_blocks(packages, catalog).select(
        *LOAD_ORDER,
        "source_name",
        "table_name",
        array_size("rows").alias("row_count"),
        "accepted",
    )


def find_validation_errors(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return every schema violation with its raw value and row, including those after an invalid block."""
    row, fields = col("row"), col("fields")
    cells = zip_with(
        validate_row(row, fields),
        fields,
        lambda cell, field: struct(field.alias("field"), cell["fault"].alias("fault")),
    )
    non_object_error = array(
        struct(lit(None).alias("field"), lit("not_an_object").alias("fault"))
    )
    errors = coalesce(
        F.filter(cells, lambda cell: cell["fault"].isNotNull()), non_object_error
    )
    entries = parse_row_entries(row)
    field = col("field")
    oversized = col("outsized")
    raw_row = _restore_row_json(row, oversized)
    return (
        explode_rows(
            explode_blocks(packages, catalog).withColumn(
                "rows", arrays_zip("rows", "outsized")
            )
        )
        .withColumns({"row": col("row.rows"), "outsized": col("row.outsized")})
        .select(*LOAD_ORDER, "row_pos", "table_name", "row", "outsized", inline(errors))
        .select(
            *LOAD_ORDER,
            "row_pos",
            coalesce("field.name", lit("")).alias("column_name"),
            "table_name",
            "fault",
            when(entries.isNull(), raw_row)
            .otherwise(
                coalesce(
                    oversized[resolve_field_key(entries, field)],
                    get_raw_value(entries, field),
                )
            )
            .alias("raw_value"),
            raw_row.alias("raw_row"),
        )
    )


def _restore_row_json(row: Column, oversized: Column) -> Column:
    """Serialize a variant row to JSON, restoring the original text of its ``oversized`` values."""

    def serialize_entry(entry: Column) -> Column:
        value = coalesce(oversized[entry["key"]], to_json(entry["value"]), lit("null"))
        return concat(to_json(entry["key"].cast("variant")), lit(":"), value)

    members = transform(
        map_entries(row.try_cast("map<string, variant>")), serialize_entry
    )
    restored = coalesce(
        concat(lit("{"), array_join(members, ","), lit("}")), oversized[""]
    )
    return when(size(oversized) > 0, restored).otherwise(to_json(row))


def find_duplicate_keys(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the first row position and count of each primary key duplicated within a block after casting."""
    key_fields = col("key_fields")
    blocks = explode_blocks(packages, catalog).withColumn(
        "key_fields", F.filter("fields", lambda field: field["key"])
    )
    return (
        explode_rows(blocks)
        .groupBy(
            *LOAD_ORDER,
            "table_name",
            build_primary_key(validate_row(col("row"), key_fields), key_fields).alias(
                "key"
            ),
        )
        .agg(
            F.min("row_pos").alias("first_row_pos"),
            count("*").cast("int").alias("copies"),
        )
        .filter(when(col("key").isNotNull(), col("copies")) > 1)
        .select(*LOAD_ORDER, "first_row_pos", "table_name", "copies")
    )


def parse_source_rows(packages: DataFrame, source: Source) -> DataFrame:
    """Parse all JSON objects received for a source into typed columns, including rejected rows.

    Values that fail to cast become null and are counted per row in ``bad_values``.
    """
    return (
        explode_rows(explode_blocks(packages, Catalog((source,))))
        .filter(parse_row_entries(col("row")).isNotNull())
        .withColumn("cells", validate_row(col("row"), col("fields")))
        .withColumns(
            {
                "values": col("cells.value"),
                "bad_values": array_size(
                    F.filter("cells", lambda cell: cell["fault"] == "bad_type")
                ),
            }
        )
        .selectExpr(*LOAD_ORDER, "row_pos", *build_cast_exprs(source), "bad_values")
    )


def detect_schema_drift(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return source names and JSON keys missing from the catalog, with the first and last package containing each."""

    def get_undeclared_keys(row: Column) -> Column:
        declared_keys = concat("fields.json_key", "fields.name")
        return coalesce(
            array_except(map_keys(parse_row_entries(row)), declared_keys), array()
        )

    is_unrouted = col("table_name").isNull()
    drift_keys = when(is_unrouted, array(lit(""))).otherwise(
        flatten(transform("rows", get_undeclared_keys))
    )
    return (
        explode_blocks(packages, catalog)
        .filter(col("source_name").isNotNull())
        .select(
            when(is_unrouted, "source").otherwise("field").alias("kind"),
            "source_name",
            explode(drift_keys).alias("json_key"),
            "package_id",
        )
        .groupBy("kind", "source_name", "json_key")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("package_id").alias("package_count"),
            F.min("package_id").alias("first_package_id"),
            F.max("package_id").alias("last_package_id"),
        )
    )


def profile_field_completeness(packages: DataFrame, catalog: Catalog) -> DataFrame:
    """Count missing, null, blank and populated values per column in accepted rows, plus rounded money values."""
    entries = col("entries")

    def classify_field(field: Column) -> Column:
        def get_state(text: Column) -> Column:
            is_present = map_contains_key(entries, resolve_field_key(entries, field))
            return (
                when(text.isNull(), when(is_present, "null").otherwise("missing"))
                .when(is_blank(text), "blank")
                .when(
                    (field["kind"] == FieldType.MONEY.value)
                    & exceeds_scale(text, PLACES),
                    "rounded",
                )
                .otherwise("exact")
            )

        return struct(
            field["name"].alias("column_name"),
            let(get_raw_value(entries, field), get_state).alias("state"),
        )

    def count_states(*states: str) -> Column:
        return count_if(col("state").isin(*states))

    return (
        explode_rows(explode_validated_blocks(packages, catalog).filter("accepted"))
        .withColumn("entries", parse_row_entries(col("row")))
        .select("table_name", inline(transform("fields", classify_field)))
        .groupBy("table_name", "column_name")
        .agg(
            count_states("missing").alias("missing_count"),
            count_states("null").alias("null_count"),
            count_states("blank").alias("blank_count"),
            count_states("exact", "rounded").alias("filled_count"),
            count_states("rounded").alias("rounded_count"),
        )
    )


def scope_versions(
    validated_packages: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Return the latest block per table and scope value, with its row count and the number of superseded rows."""
    return (
        accepted_rows(validated_packages, sources)
        .groupBy("table_name", col("scope")[0].alias("scope_id"), *LOAD_ORDER)
        .agg(count("*").alias("row_count"))
        .groupBy("table_name", "scope_id")
        .agg(
            F.max(struct(*LOAD_ORDER, "row_count")).alias("winner"),
            count("*").alias("versions"),
            F.sum("row_count").alias("all_rows"),
        )
        .select(
            "table_name",
            "scope_id",
            "winner.*",
            "versions",
            (col("all_rows") - col("winner.row_count")).alias("superseded_rows"),
        )
    )


def find_resend_overwrites(
    validated_packages: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Find objects whose current rows come from a resend of an earlier package, ``first_package_id``.

    Packages are dated by the first occurrence of their body. ``undone_package_id`` is the object's latest
    package dated after the original, a correction that the resend overwrote. It is null if no update was lost.
    """
    hashed = spool(validated_packages.withColumn("body", sha2("body", 256)))
    originals = with_totals(
        hashed.select("package_id", "body"),
        ["body"],
        first_package_id=F.min("package_id"),
    )
    return (
        accepted_rows(hashed, sources)
        .selectExpr("table_name", "scope[0] as scope_id", "package_id")
        .distinct()
        .join(originals, "package_id")
        .groupBy("table_name", "scope_id")
        .agg(
            F.max("package_id").alias("package_id"),
            max_by("first_package_id", "package_id").alias("first_package_id"),
            F.max("first_package_id").alias("undone_package_id"),
        )
        .filter("package_id > first_package_id")
        .withColumn(
            "undone_package_id", nullif("undone_package_id", "first_package_id")
        )
    )


def months_to_rewrite(
    changes: NetChanges, tables: TableReader, sources: Sequence[Source]
) -> DataFrame:
    """Return deleted, inserted and retained row counts for each table and month affected by a load."""

    def tag_rows(source: Source, role: str, df: DataFrame) -> DataFrame:
        return df.select(
            lit(source.table_name).alias("table_name"),
            month_label("date").alias("month"),
            lit(role).alias("role"),
        )

    tagged_dfs = []
    for source in sources:
        stored = tables.read(source)
        tagged_dfs += [
            tag_rows(source, "stored", stored),
            tag_rows(
                source, "kept", drop_matching_rows(stored, changes.removals(source))
            ),
            tag_rows(source, "added", changes.inserts(source)),
        ]
    stored, retained, inserted = (
        count_if(col("role") == role) for role in ("stored", "kept", "added")
    )
    return (
        union_all(tagged_dfs)
        .groupBy("table_name", "month")
        .agg(
            (stored - retained).alias("rows_removed"),
            inserted.alias("rows_added"),
            retained.alias("rows_kept"),
        )
        .filter((col("rows_removed") > 0) | (col("rows_added") > 0))
    )


def amount_history(validated_packages: DataFrame, stored_goods: DataFrame) -> DataFrame:
    """Build an SCD Type 2 amount history per goods item from its stored row and accepted rows in load order."""
    state_cols = [
        col("id").alias("goods_id"),
        "amount",
        col("created_at").alias("valid_from"),
    ]
    updates = materialize(
        cast_to_source_schema(accepted_rows(validated_packages, [GOODS]), GOODS).select(
            *state_cols, *LOAD_ORDER
        )
    )
    stored = stored_goods.select(*state_cols)
    updated_ids = [updates.select("goods_id").distinct()]

    # Only goods with updates need ordering. Stored rows have a null package ID, so they sort first.
    states = get_matching_rows(stored, updated_ids).unionByName(
        updates, allowMissingColumns=True
    )
    previous = running_max(struct(*LOAD_ORDER, "amount"))
    changes = with_preceding_aggregates(
        states, ["goods_id"], LOAD_ORDER, previous=previous
    ).filter(
        col("previous").isNull() | ~col("previous.amount").eqNullSafe(col("amount"))
    )
    versions = with_preceding_aggregates(
        changes.drop("previous"), ["goods_id"], LOAD_ORDER, earlier=running_sum(lit(1))
    )
    end_times = versions.select(
        "goods_id", col("earlier").alias("version"), col("valid_from").alias("valid_to")
    )
    return (
        versions.withColumn("version", col("earlier") + 1)
        .join(end_times, ["goods_id", "version"], "left")
        .unionByName(
            drop_matching_rows(stored, updated_ids).withColumn("version", lit(1)),
            allowMissingColumns=True,
        )
        .select(
            "goods_id",
            col("version").cast("int"),
            "amount",
            "valid_from",
            "valid_to",
            "package_id",
        )
    )
