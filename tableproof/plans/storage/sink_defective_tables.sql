WITH cells AS (
    SELECT table_name, '' AS suffix, column_name, value_text FROM {{shop_cells}}
    UNION ALL SELECT table_name, '_defective', column_name, value_text FROM {{damaged_cells}}
)
SELECT table_name || suffix AS table_name, column_name, column_position, data_type,
       count(cells.suffix) AS total_rows, count(cells.suffix) - count(value_text) AS null_count
FROM (SELECT *, unnest(['', '_defective']) AS suffix FROM {{shop_columns}})
LEFT JOIN cells USING (table_name, suffix, column_name)
GROUP BY ALL
