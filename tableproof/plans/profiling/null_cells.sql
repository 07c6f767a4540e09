-- Whether each cell of the five retail tables is null, with a number for its row.
WITH all_rows AS (
    SELECT * REPLACE ('retail_' || table_name AS table_name) FROM {{scan_tables}}
    UNION ALL BY NAME SELECT 'retail_products' AS table_name, * FROM retail_products
)
SELECT table_name, row_no, column_name, column_position, is_null
FROM (SELECT table_name, row_number() OVER () AS row_no, COLUMNS(* EXCLUDE table_name) IS NULL
      FROM all_rows)
UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
JOIN {{retail_columns}} USING (table_name, column_name)
