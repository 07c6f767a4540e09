SELECT * EXCLUDE (sorted),
       sorted[(1 * finite_count + 99) // 100] AS p01,
       sorted[(25 * finite_count + 99) // 100] AS p25,
       sorted[(50 * finite_count + 99) // 100] AS p50,
       sorted[(75 * finite_count + 99) // 100] AS p75,
       sorted[(99 * finite_count + 99) // 100] AS p99
FROM (
    SELECT table_name, column_name, count(cells.table_name) - count(x) AS null_count,
           count(*) FILTER (NOT isfinite(x)) AS non_finite_count,
           count(finite) AS finite_count,
           count(*) FILTER (finite = 0) AS zero_count,
           count(*) FILTER (finite < 0) AS negative_count,
           favg(finite) AS mean_value, stddev_samp(finite) AS stddev_value,
           list(finite ORDER BY finite NULLS LAST) AS sorted
    FROM (SELECT *, if(isfinite(x), x, NULL) AS finite FROM {{measure_values}}) AS cells
    RIGHT JOIN {{retail_columns}} USING (table_name, column_name)
    WHERE column_name IN ('quantity', 'unit_price', 'amount')
    GROUP BY ALL
)
