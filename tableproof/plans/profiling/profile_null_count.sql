SELECT DISTINCT table_name, column_name, null_count FROM {{profile_dataset}}
