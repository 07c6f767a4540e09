SELECT * FROM {{scan_tables}}
