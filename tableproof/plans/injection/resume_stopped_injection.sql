WITH inputs AS {{scan_tables}}, copies AS {{inject_suite}},
     added AS (SELECT * FROM copies EXCEPT ALL SELECT * FROM inputs),
     removed AS (SELECT * FROM inputs EXCEPT ALL SELECT * FROM copies)
SELECT name || '_defective' AS table_name,
       (SELECT count(*) FROM copies WHERE copies.table_name = name) AS row_count,
       (SELECT count(*) FROM added WHERE added.table_name = name) AS added_rows,
       (SELECT count(*) FROM removed WHERE removed.table_name = name) AS removed_rows
FROM unnest(['customers', 'orders', 'order_items', 'payments']) AS stored(name)
UNION ALL SELECT 'injected_defects', 8, NULL, NULL
