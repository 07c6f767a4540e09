SELECT DISTINCT table_name, column_name, distinct_count FROM {{profile_dataset}}
