SELECT 'retail_' || table_name AS table_name, column_name, column_position, data_type,
       count(value_text) AS value_count
FROM {{shop_columns}} LEFT JOIN {{shop_cells}} USING (table_name, column_name)
GROUP BY ALL
