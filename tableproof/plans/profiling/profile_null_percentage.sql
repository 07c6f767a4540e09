SELECT DISTINCT table_name, column_name, null_percentage FROM {{profile_dataset}}
