WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS n FROM {{numbered_keys}}
)
SELECT 'retail_' || table_name AS table_name, window_name, key_position, key_value, row_count
FROM (SELECT *, unnest(['head', 'middle', 'tail']) AS window_name,
             unnest([2, n // 2, n - 40]) AS first_position
      FROM numbered)
WHERE key_position - first_position BETWEEN 0 AND 99
