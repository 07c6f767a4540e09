SELECT * EXCLUDE (key_value, defect_type) FROM {{damaged_rows}}
