WITH cells AS MATERIALIZED {{shop_cells}}, pairs AS (
    SELECT table_name, a.column_name AS determinant, b.column_name AS dependent,
           a.value_text AS group_value, b.value_text AS dependent_value, count(*) AS n
    FROM cells AS a JOIN cells AS b USING (table_name, row_no)
    WHERE a.value_text IS NOT NULL
    GROUP BY ALL
), value_groups AS (
    SELECT table_name, determinant, dependent, group_value, sum(n) AS size, max(n) AS majority
    FROM pairs
    GROUP BY ALL
)
SELECT table_name, determinant, dependent, coalesce(sum(size), 0)::BIGINT AS row_count,
       count(size) AS group_count, count(*) FILTER (majority < size) AS conflicting_groups,
       coalesce(sum(size - majority), 0)::BIGINT AS exception_rows,
       row_count > 0 AND 100 * exception_rows <= row_count AS holds
FROM (SELECT 'retail_' || table_name AS table_name, a.column_name AS determinant,
             b.column_name AS dependent
      FROM {{shop_columns}} AS a JOIN {{shop_columns}} AS b USING (table_name))
LEFT JOIN (SELECT * REPLACE ('retail_' || table_name AS table_name) FROM value_groups)
    USING (table_name, determinant, dependent)
WHERE determinant <> dependent
GROUP BY table_name, determinant, dependent
