WITH cells AS (
    SELECT 'retail_' || table_name AS table_name, column_name, data_type, value_text,
           if(data_type IN ('int', 'double'), try_cast(value_text AS DOUBLE), NULL) AS x,
           50 * count(value_text) OVER (PARTITION BY table_name, column_name, value_text)
               >= count(value_text) OVER (PARTITION BY table_name, column_name) AS is_common
    FROM {{shop_cells}} JOIN {{shop_columns}} USING (table_name, column_name)
), summary AS (
    SELECT table_name, column_name, data_type, count(*) AS total, count(value_text) AS n,
           count(DISTINCT value_text) AS different, count(*) FILTER (is_common) AS common,
           string_agg(DISTINCT value_text, ',' ORDER BY value_text) FILTER (is_common) AS listed,
           list(x ORDER BY x) FILTER (isfinite(x)) AS finite,
           finite[(len(finite) + 99) // 100] AS low, finite[(99 * len(finite) + 99) // 100] AS high
    FROM cells
    GROUP BY table_name, column_name, data_type
    HAVING n > 0
)
SELECT table_name, column_name, 'between' AS rule_type, low, high, NULL::VARCHAR AS allowed_values,
       n - len([x FOR x IN finite IF x BETWEEN low AND high]) AS violation_count
FROM summary WHERE low IS NOT NULL
UNION ALL SELECT table_name, column_name, 'not_null', NULL, NULL, NULL, total - n
          FROM summary WHERE 100 * n >= 98 * total
UNION ALL SELECT table_name, column_name, 'unique', NULL, NULL, NULL, n - different
          FROM summary WHERE data_type IN ('bigint', 'string') AND 100 * different >= 95 * n
UNION ALL SELECT table_name, column_name, 'allowed', NULL, NULL, listed, n - common
          FROM summary WHERE data_type = 'string' AND 100 * common >= 95 * n
