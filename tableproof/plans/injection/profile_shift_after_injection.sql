SELECT clean.table_name, clean.column_name,
       damaged.total_rows - clean.total_rows AS row_delta,
       damaged.null_count - clean.null_count AS null_delta,
       damaged.distinct_count - clean.distinct_count AS distinct_delta,
       damaged.top_count - clean.value_count AS top_count_delta,
       damaged.min_value IS DISTINCT FROM clean.min_value
           OR damaged.max_value IS DISTINCT FROM clean.max_value AS bounds_changed
FROM {{profile_dataset}} AS clean
JOIN {{inject_and_profile}} AS damaged
    ON 'retail_' || damaged.table_name = clean.table_name || '_defective'
    AND damaged.column_name = clean.column_name
WHERE value_rank <= 1 AND clean.table_name <> 'retail_payments'
