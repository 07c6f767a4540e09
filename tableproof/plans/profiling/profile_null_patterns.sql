SELECT table_name, null_columns, null_column_count, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM (
    SELECT table_name,
           coalesce(string_agg(column_name, ',' ORDER BY column_position) FILTER (is_null), '')
               AS null_columns,
           count(*) FILTER (is_null)::INTEGER AS null_column_count
    FROM {{null_cells}}
    GROUP BY table_name, row_no
)
GROUP BY table_name, null_columns, null_column_count
