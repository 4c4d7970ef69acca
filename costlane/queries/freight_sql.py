"""DuckDB SQL equivalents of the goods movement reports."""

_TRANSFERS = """
    SELECT *, (SELECT coalesce(sum(amount), 0) FROM reg_direct_expenses WHERE goods_doc_id = id) AS cost
    FROM doc_transfers QUALIFY date = max(date) OVER (PARTITION BY id)"""

LANE_RATES = f"""
    WITH loads AS (
        SELECT transfer_id AS id, sum(weight) AS load
        FROM doc_link_goods_transfers JOIN ref_goods ON ref_goods.id = goods_id
        WHERE isfinite(weight) AND weight > 0 GROUP BY transfer_id
    )
    SELECT strftime(date, '%Y-%m') AS month, out_warehouse_id, in_warehouse_id, count(*) AS transfer_count,
           coalesce(sum(load), 0) AS kilograms, sum(cost)::DECIMAL(28, 4) AS direct_cost,
           direct_cost::DOUBLE / nullif(kilograms, 0) AS cost_per_kg
    FROM ({_TRANSFERS}) LEFT JOIN loads USING (id) GROUP BY month, out_warehouse_id, in_warehouse_id"""

MONTH_END_POSITIONS = """
    WITH calendar AS (SELECT DISTINCT date_trunc('month', date) AS first_day FROM reg_goods_location),
    positions AS (
        SELECT first_day, goods_id, warehouse_id, goods_status
        FROM calendar JOIN reg_goods_location ON date < first_day + INTERVAL 1 MONTH
        QUALIFY 1 = row_number() OVER (
            PARTITION BY first_day, goods_id ORDER BY date DESC, registrar_id DESC, registrar_type DESC
        )
    )
    SELECT strftime(first_day, '%Y-%m') AS month, warehouse_id, goods_status, count(*) AS goods_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 4) AS goods_amount
    FROM positions LEFT JOIN ref_goods ON id = goods_id GROUP BY ALL"""

BASIS_CHAINS = f"""
    WITH RECURSIVE transfers AS ({_TRANSFERS}),
    chains AS (
        SELECT id, id AS root_transfer_id, document_id AS root_document_id, 0 AS depth, cost AS so_far
        FROM transfers WHERE document_id IS NULL OR document_id NOT IN (SELECT id FROM transfers)
        UNION ALL
        SELECT based.id, root_transfer_id, root_document_id, depth + 1, so_far + based.cost
        FROM chains JOIN transfers based ON based.document_id = chains.id
    )
    SELECT id AS transfer_id, root_transfer_id, root_document_id, depth, so_far::DECIMAL(28, 4) AS chain_cost,
           depth IS NULL AS reaches_cycle
    FROM transfers LEFT JOIN chains USING (id)"""

SHARING_GROUPS = f"""
    WITH RECURSIVE transfers AS ({_TRANSFERS}),
    uses AS (
        SELECT * FROM (
            SELECT 'good ' || goods_id AS shared, transfer_id AS id FROM doc_link_goods_transfers
            UNION
            SELECT 'bill ' || registrar_id, goods_doc_id FROM reg_direct_expenses
        ) SEMI JOIN transfers USING (id)
    ),
    spokes AS (SELECT DISTINCT id, min(id) OVER (PARTITION BY shared) AS other FROM uses),
    ties AS (SELECT id, other FROM spokes UNION SELECT other, id FROM spokes),
    labels(id, group_id) USING KEY (id) AS (
        SELECT id, id FROM transfers
        UNION ALL
        SELECT ties.other, min(labels.group_id)
        FROM labels JOIN ties USING (id) JOIN recurring.labels known ON known.id = ties.other
        WHERE labels.group_id < known.group_id GROUP BY ties.other
    )
    SELECT id AS transfer_id, group_id, count(*) OVER members AS group_size,
           (sum(cost) OVER members)::DECIMAL(28, 4) AS group_cost
    FROM transfers JOIN labels USING (id) WINDOW members AS (PARTITION BY group_id)"""
