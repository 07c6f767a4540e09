WITH cells AS {{damaged_cells}}
SELECT table_name || '_defective' AS table_name, column_name, total_rows, null_count,
       null_percentage, distinct_count, min_value, max_value,
       value_text AS top_value, value_count AS top_count
FROM {{profile_of_cells}}
WHERE value_rank <= 1
