"""Reports on transfers, goods and payments that do not depend on cost allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    stack,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from costlane.catalog.freight import (
    DIRECT_EXPENSES,
    GOODS,
    LOCATIONS,
    TRANSFER_LINKS,
    TRANSFERS,
)
from costlane.functions.money import (
    PLACES,
    MONEY_SCALE,
    coalesce_zero,
    round_money,
    sum_or_zero,
)
from costlane.functions.months import month_label, month_start
from costlane.operators.graphs import connected_components, trace_to_roots
from costlane.operators.groups import (
    get_latest_records,
    aggregate_by_key,
    union_all,
    with_totals,
)
from costlane.operators.transfers import (
    sum_direct_costs,
    get_latest_headers,
    aggregate_cargo,
)
from costlane.runtime import materialize
from costlane.sources.tables import TableReader

# Movement types that increase a client's balance (charges) or decrease it (discounts, payments).
DEBITS = ("Начисление",)
CREDITS = ("Скидка", "Оплата")


def transfer_documents(tables: TableReader) -> DataFrame:
    """Return each transfer header with its link count and the latest load time of its links."""
    links = tables.read(TRANSFER_LINKS).withColumnRenamed("transfer_id", "id")
    return (
        tables.read(TRANSFERS)
        .select(
            "id",
            "date",
            "number",
            "type_transfer",
            "out_warehouse_id",
            "in_warehouse_id",
            "created_at",
        )
        .join(
            aggregate_by_key(
                links,
                ["id"],
                link_count=count("*"),
                links_created_at=F.max("created_at"),
            ),
            "id",
            "left",
        )
        .withColumn("link_count", zeroifnull("link_count"))
    )


def lane_rates(tables: TableReader) -> DataFrame:
    """Compute direct cost per kilogram by month, origin warehouse and destination warehouse."""
    lane_cols = ["out_warehouse_id", "in_warehouse_id"]
    return (
        get_latest_headers(tables, *lane_cols)
        .join(aggregate_cargo(tables), "transfer_id", "left")
        .join(sum_direct_costs(tables), "transfer_id", "left")
        .groupBy(month_label("date").alias("month"), *lane_cols)
        .agg(
            count("*").alias("transfer_count"),
            zeroifnull(F.sum("kilograms")).alias("kilograms"),
            sum_or_zero("direct_cost").alias("direct_cost"),
        )
        .withColumn(
            "cost_per_kg", try_divide(col("direct_cost").cast("double"), "kilograms")
        )
    )


def basis_chains(tables: TableReader) -> DataFrame:
    """Trace each transfer through its parent transfers to the root, accumulating direct costs."""
    transfers = materialize(
        get_latest_headers(tables, "document_id")
        .join(sum_direct_costs(tables), "transfer_id", "left")
        .select(
            col("transfer_id").alias("node"),
            col("document_id").alias("parent"),
            coalesce_zero("direct_cost").alias("chain_cost"),
        )
    )
    root_documents = transfers.select(
        col("node").alias("root"), col("parent").alias("root_document_id")
    )
    return (
        trace_to_roots(transfers, ["chain_cost"])
        .join(root_documents, "root", "left")
        .select(
            col("node").alias("transfer_id"),
            col("root").alias("root_transfer_id"),
            "root_document_id",
            "depth",
            "chain_cost",
            col("root").isNull().alias("reaches_cycle"),
        )
    )


def sharing_groups(tables: TableReader) -> DataFrame:
    """Assign each transfer to a connected component of transfers linked by shared goods or invoices."""
    transfers = materialize(
        tables.read(TRANSFERS).select(col("id").alias("node")).distinct()
    )

    def build_edges(association_df: DataFrame) -> DataFrame:
        """Link transfers that share a key to the one with the lowest ID, which avoids generating all pairs."""
        matched = association_df.toDF("shared", "node").join(
            transfers, "node", "left_semi"
        )
        min_nodes = aggregate_by_key(matched, ["shared"], first=F.min("node"))
        return (
            matched.join(min_nodes, "shared")
            .filter(col("node") != col("first"))
            .select("node", "first")
        )

    association_dfs = [
        tables.read(TRANSFER_LINKS).select("goods_id", "transfer_id"),
        tables.read(DIRECT_EXPENSES).select("registrar_id", "goods_doc_id"),
    ]
    members = materialize(
        transfers.join(
            connected_components(union_all(map(build_edges, association_dfs))),
            "node",
            "left",
        )
        .select(
            col("node").alias("transfer_id"),
            coalesce("component", "node").alias("component"),
        )
        .join(sum_direct_costs(tables), "transfer_id", "left")
    )
    return with_totals(
        members,
        ["component"],
        group_id=F.min("transfer_id"),
        group_size=count("*"),
        group_cost=sum_or_zero("direct_cost"),
    ).drop("component", "direct_cost")


def month_end_positions(tables: TableReader) -> DataFrame:
    """Compute month-end inventory count and value by warehouse and status for every month that has scans.

    Positions are running sums of inbound and outbound deltas, which avoids repeating each item for the
    months in which it does not move.
    """
    position_cols = ["warehouse_id", "goods_status"]
    order_cols = ["date", "registrar_id", "registrar_type"]
    scans = tables.read(LOCATIONS).select(
        "goods_id", month_start("date").alias("since"), *order_cols, *position_cols
    )
    scan_months = scans.agg(collect_set(unix_date("since"))).first()[0]

    amounts = tables.read(GOODS).select(col("id").alias("goods_id"), "amount")
    next_scan_month = lead("since").over(
        Window.partitionBy("goods_id").orderBy("since")
    )
    deltas = (
        get_latest_records(scans, ["goods_id", "since"], order_cols)
        .join(amounts, "goods_id", "left")
        .withColumn("until", next_scan_month)
        .select(
            *position_cols,
            "amount",
            stack(lit(2), "since", lit(1), "until", lit(-1)).alias("since", "sign"),
        )
        .filter(col("since").isNotNull())
        .groupBy(*position_cols, "since")
        .agg(
            F.sum("sign").alias("goods"),
            sum_or_zero(col("sign") * col("amount")).alias("amount"),
        )
    )
    position_window = Window.partitionBy(*position_cols).orderBy("since")
    months_held = F.filter(
        transform(
            lit(scan_months).cast("array<int>"), lambda day: date_from_unix_date(day)
        ),
        lambda month: (month >= col("since"))
        & (col("until").isNull() | (month < col("until"))),
    )
    return (
        deltas.withColumns(
            {
                "goods_count": F.sum("goods").over(position_window),
                "goods_amount": F.sum("amount").over(position_window).cast(MONEY_SCALE),
                "until": lead("since").over(position_window),
            }
        )
        .filter(col("goods_count") > 0)
        .withColumn("first_day", explode(months_held))
        .select(
            month_label("first_day").alias("month"),
            *position_cols,
            "goods_count",
            "goods_amount",
        )
    )


def warehouse_reach(tables: TableReader, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct goods and clients per warehouse with HyperLogLog, by month and overall (``all``).

    The monthly sketches are merged for the overall estimate, so the scans are read only once.
    """
    clients = tables.read(GOODS).select(col("id").alias("goods_id"), "client_id")
    # HLL sketches ignore empty strings, so hash the IDs first.
    client_hash = when(col("client_id").isNotNull(), xxhash64("client_id"))
    return (
        tables.read(LOCATIONS)
        .filter(col("warehouse_id").isNotNull())
        .join(clients, "goods_id", "left")
        .groupBy("warehouse_id", month_label("date").alias("month"))
        .agg(
            count("*").alias("scans"),
            hll_sketch_agg(xxhash64("goods_id"), lg_config_k).alias("goods"),
            hll_sketch_agg(client_hash, lg_config_k).alias("clients"),
        )
        .withColumn("month", explode(array("month", lit("all"))))
        .groupBy("warehouse_id", "month")
        .agg(
            F.sum("scans").alias("scan_count"),
            hll_sketch_estimate(hll_union_agg("goods")).alias("goods_estimate"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("clients_estimate"),
        )
    )


def find_heavy_hitter_clients(
    tables: TableReader, min_share: float = 0.004
) -> DataFrame:
    """Find clients whose goods account for at least ``min_share`` of all transfer lines that have a client.

    Counts are exact because map-side aggregation per client costs no more than a sketch would.
    """
    clients = (
        tables.read(GOODS)
        .filter("client_id is not null")
        .selectExpr("id as goods_id", "client_id")
    )
    counts = materialize(
        tables.read(TRANSFER_LINKS)
        .join(clients, "goods_id")
        .groupBy("client_id")
        .count()
    )
    total_links = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(col("count") >= min_share * total_links).select(
        "client_id",
        col("count").alias("links_estimate"),
        lit(total_links).cast("bigint").alias("total_links"),
    )


def payment_totals(payments: DataFrame, price_types: DataFrame) -> DataFrame:
    """Sum charges, discounts and payments per goods item. Reversal flags are counted but do not negate amounts."""
    movement_types = price_types.select(
        col("id").alias("price_type_id"), "movement_type"
    )
    return (
        payments.join(movement_types, "price_type_id", "left")
        .groupBy("goods_id", "movement_type")
        .agg(
            count("*").alias("entry_count"),
            count_if("storno").alias("storno_count"),
            F.sum("amount").alias("amount"),
            F.max("date").alias("last_date"),
        )
    )


def receivables(
    payments: DataFrame, price_types: DataFrame, goods: DataFrame, as_of: date
) -> DataFrame:
    """Compute each client's charges, credits and balance, with unpaid charges split into aging buckets.

    Credits apply to the oldest charges first (FIFO). The amount outstanding beyond a given age is therefore the sum of
    those charges minus credits, so no per-client sort is needed. Entries for unknown goods go to a null client.
    """
    amount = round_money(col("amount"), PLACES)
    movement = col("movement_type")
    value = col("value")
    entries = (
        payments.join(
            price_types.selectExpr("id as price_type_id", "movement_type"),
            "price_type_id",
        )
        .withColumn(
            "value",
            when(movement.isin(*DEBITS), amount).when(movement.isin(*CREDITS), -amount),
        )
        .filter(value.isNotNull())
        .join(goods.selectExpr("id as goods_id", "client_id"), "goods_id", "left")
    )
    age_days = datediff(lit(as_of), col("date").cast("date"))
    credited = sum_or_zero(when(value < 0, -value))

    def sum_outstanding(condition: Column) -> Column:
        return greatest(
            sum_or_zero(when((value > 0) & condition, value)) - credited, lit(0)
        )

    totals = {
        "charged": sum_or_zero(when(value > 0, value)),
        "credited": credited,
        "balance": sum_or_zero(value),
        "due_to_30": sum_outstanding(lit(True)) - sum_outstanding(age_days > 30),
        "due_31_60": sum_outstanding(age_days > 30) - sum_outstanding(age_days > 60),
        "due_over_60": sum_outstanding(age_days > 60),
    }
    return entries.groupBy("client_id").agg(
        *(expr.cast(MONEY_SCALE).alias(name) for name, expr in totals.items())
    )
