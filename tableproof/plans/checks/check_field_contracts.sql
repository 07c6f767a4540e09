WITH actual AS (
    SELECT table_name, column_name, data_type AS actual_type,
           count(*) FILTER (is_null) AS null_count
    FROM {{retail_columns}} LEFT JOIN {{null_cells}} USING (table_name, column_name)
    GROUP BY ALL
)
SELECT field_id, table_name, column_name, data_type AS declared_type, actual_type, null_count,
       CASE WHEN field_id IS NULL THEN 'undeclared'
            WHEN table_name NOT IN (SELECT table_name FROM actual) THEN 'missing_table'
            WHEN actual_type IS NULL THEN 'missing_column'
            WHEN actual_type <> data_type THEN 'wrong_type'
            WHEN is_required AND null_count > 0 THEN 'has_nulls'
            ELSE 'ok'
       END AS verdict
FROM field_contracts FULL JOIN actual USING (table_name, column_name)
