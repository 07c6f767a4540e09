WITH counted AS (
    SELECT order_month, column_name, cell, count(*) AS n, count(*) FILTER (is_later) AS later
    FROM (SELECT date_trunc('month', order_date)::DATE AS order_month,
                 load_ts >= TIMESTAMP '2025-07-01' AS is_later, COLUMNS(*)::VARCHAR
          FROM retail_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (order_month, is_later))))
    GROUP BY ALL
)
SELECT order_month, column_name, sum(n)::BIGINT AS total_rows,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       count(cell) AS distinct_count, max(n) AS top_count,
       CASE sum(later) WHEN 0 THEN 'kept' WHEN sum(n) THEN 'added' ELSE 'replaced' END
           AS refresh_action
FROM counted
GROUP BY order_month, column_name
