"""DuckDB SQL for the final results of the scan streaming jobs, computed over the full archive."""

LATEST_POSITIONS = """
    SELECT goods_id, date, registrar_id, warehouse_id, goods_status,
           min(date) OVER scans AS first_date, count(*) OVER scans AS scan_count
    FROM reg_goods_location WINDOW scans AS (PARTITION BY goods_id)
    QUALIFY row_number() OVER (scans ORDER BY date DESC, registrar_id DESC, registrar_type DESC) = 1"""

TRANSIT_TIMES = """
    WITH scans AS (
        SELECT *, min(date) FILTER (goods_status = 2) OVER (PARTITION BY registrar_id, goods_id) AS left_at
        FROM reg_goods_location
    )
    SELECT registrar_id, goods_id, left_at AS dispatched_at,
           min(date) FILTER (goods_status = 3 AND date >= left_at) AS arrived_at,
           (epoch_us(arrived_at) - epoch_us(left_at)) // 1000000 AS transit_seconds
    FROM scans WHERE left_at IS NOT NULL GROUP BY registrar_id, goods_id, left_at"""
