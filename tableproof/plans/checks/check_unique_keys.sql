WITH cells AS {{shop_cells}}, keyed AS (
    SELECT table_name, row_no, list(value_text ORDER BY column_position) AS whole_row,
           whole_row[1]::BIGINT AS key_value
    FROM cells JOIN {{shop_columns}} USING (table_name, column_name)
    WHERE table_name <> 'order_items'
    GROUP BY table_name, row_no
), by_column AS (
    SELECT table_name, key_value, column_name, count(*) AS row_count,
           count(DISTINCT whole_row) AS version_count, count(DISTINCT [value_text]) > 1 AS differs
    FROM keyed JOIN cells USING (table_name, row_no)
    GROUP BY ALL
)
SELECT 'retail_' || table_name AS table_name, key_value, row_count, version_count,
       coalesce(string_agg(column_name, ',' ORDER BY column_position) FILTER (differs), '')
           AS differing_columns
FROM by_column JOIN {{shop_columns}} USING (table_name, column_name)
WHERE row_count > 1
GROUP BY ALL
