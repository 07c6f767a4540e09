WITH cells AS MATERIALIZED (
    SELECT row_no, column_name, data_type, value_text,
           max(value_text) FILTER (column_name = 'status') OVER (PARTITION BY row_no) AS status
    FROM {{shop_cells}} JOIN {{shop_columns}} USING (table_name, column_name)
    WHERE table_name = 'orders'
), tests AS (
    SELECT status, 'is_null' AS rule_type, column_name, NULL AS other_column,
           value_text IS NULL AS passes
    FROM cells
    UNION ALL SELECT status, 'not_null', column_name, NULL, value_text IS NOT NULL FROM cells
    UNION ALL SELECT a.status, 'not_after', a.column_name, b.column_name,
                     a.value_text <= b.value_text
              FROM cells AS a JOIN cells AS b USING (row_no, data_type)
              WHERE data_type = 'timestamp_ntz' AND a.column_name <> b.column_name
), tallies AS (
    SELECT * EXCLUDE (passes), count(passes) AS tested_rows,
           count(*) FILTER (NOT passes) AS violation_count, count(*) AS status_rows
    FROM tests
    WHERE column_name <> 'status'
    GROUP BY ALL
)
SELECT * EXCLUDE (status_rows),
       sum(tested_rows) OVER overall >= 20
           AND 100 * sum(violation_count) OVER overall <= 3 * sum(tested_rows) OVER overall
           AS holds_overall
FROM tallies
WINDOW overall AS (PARTITION BY rule_type, column_name, other_column)
QUALIFY status IS NOT NULL AND 100 * status_rows >= sum(status_rows) OVER overall
    AND tested_rows >= 20 AND 100 * violation_count <= 3 * tested_rows
