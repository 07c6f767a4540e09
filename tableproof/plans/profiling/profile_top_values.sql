SELECT table_name, column_name, value_rank, value_text, value_count FROM {{profile_dataset}}
