WITH all_rows AS (
    SELECT 'customer' AS table_name, COLUMNS(*)::VARCHAR FROM customer
    UNION ALL BY NAME SELECT 'orders' AS table_name, COLUMNS(*)::VARCHAR FROM orders
    UNION ALL BY NAME SELECT 'lineitem' AS table_name, COLUMNS(*)::VARCHAR FROM lineitem
    UNION ALL BY NAME SELECT 'nation' AS table_name, COLUMNS(*)::VARCHAR FROM nation
    UNION ALL BY NAME SELECT 'events' AS table_name, COLUMNS(*)::VARCHAR FROM events
    UNION ALL BY NAME SELECT 'documents' AS table_name, COLUMNS(*)::VARCHAR FROM documents
    UNION ALL BY NAME SELECT 'embeddings' AS table_name, COLUMNS(*)::VARCHAR FROM embeddings
), cells AS (
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
), counted AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_position,
           if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS value_text,
           count(cells.table_name) AS n
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('customer', 'orders', 'lineitem', 'nation', 'events', 'documents',
                         'embeddings')
    GROUP BY ALL
)
SELECT table_name, column_name, column_position, sum(n)::BIGINT AS total_rows,
       sum(if(value_text IS NULL, n, 0))::BIGINT AS null_count, count(value_text) AS distinct_count,
       max(n) AS top_count, list_sum(max(n, 10))::BIGINT AS top_ten_rows,
       total_rows > 0 AND distinct_count = total_rows AS is_key
FROM counted
GROUP BY table_name, column_name, column_position
