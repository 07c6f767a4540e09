WITH runs(run_no) AS (VALUES (1), (2), (3)
), delivered AS (
    SELECT run_no, order_id, customer_id, order_date, shipped_date, status, load_ts,
           null_customer OR order_date IS NULL OR bad_status OR early_shipping AS is_invalid
    FROM runs JOIN {{order_faults}} ON run_no > 1 OR load_ts < TIMESTAMP '2025-07-01'
), offered AS (
    SELECT *, true AS is_delivered FROM delivered WHERE NOT is_invalid
    UNION ALL BY NAME SELECT *, false AS is_delivered FROM runs, baseline_orders
), stored AS (
    SELECT 'orders' AS table_name, * FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY run_no, order_id
        ORDER BY load_ts DESC, is_delivered DESC, status DESC, customer_id DESC, order_date DESC,
                 shipped_date DESC NULLS LAST) = 1
    UNION ALL BY NAME SELECT 'rejected_orders' AS table_name, * FROM delivered WHERE is_invalid
), counted AS (
    SELECT run_no::INT AS run_no, table_name, column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (is_invalid, is_delivered))::VARCHAR FROM stored)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_no, table_name))))
    GROUP BY ALL
), wanted AS (
    SELECT * FROM runs, unnest(['orders', 'rejected_orders']) AS tables(table_name),
        (SELECT column_name FROM (DESCRIBE baseline_orders))
)
SELECT run_no, table_name, column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, coalesce(max(n), 0) AS top_count
FROM wanted LEFT JOIN counted USING (run_no, table_name, column_name)
GROUP BY ALL
