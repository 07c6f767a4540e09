SELECT column_name, total_rows, null_count, null_percentage, distinct_count,
       value_count AS top_count, min_value, max_value
FROM {{profile_dataset}}
WHERE table_name = 'retail_payments' AND value_rank <= 1
