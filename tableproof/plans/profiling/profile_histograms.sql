SELECT table_name, column_name, (20 * smaller // n + 1)::INTEGER AS bucket_no, min(x) AS low_value,
       max(x) AS high_value, count(*) AS row_count, count(DISTINCT x) AS distinct_count
FROM (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x) - 1 AS smaller,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM {{measure_values}}
    WHERE isfinite(x)
)
GROUP BY ALL
