SELECT DISTINCT table_name, column_name, min_value, max_value FROM {{profile_dataset}}
