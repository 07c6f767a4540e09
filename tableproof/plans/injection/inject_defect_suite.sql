SELECT * REPLACE (table_name || '_defective' AS table_name) FROM {{inject_suite}}
