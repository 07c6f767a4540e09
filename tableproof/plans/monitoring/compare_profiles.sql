SELECT column_name,
       coalesce(count(*) FILTER (NOT is_current AND cell IS NULL)
                / nullif(count(*) FILTER (NOT is_current), 0) * 100, 0) AS baseline_null_pct,
       coalesce(count(*) FILTER (is_current AND cell IS NULL)
                / nullif(count(*) FILTER (is_current), 0) * 100, 0) AS current_null_pct,
       count(DISTINCT cell) FILTER (NOT is_current) AS baseline_distinct,
       count(DISTINCT cell) FILTER (is_current) AS current_distinct,
       count(DISTINCT cell) - baseline_distinct AS new_values,
       count(DISTINCT cell) - current_distinct AS lost_values,
       count(cell) FILTER (is_new) AS rows_with_new_values,
       if(min(low) IS NULL, NULL, count(*) FILTER (number NOT BETWEEN low AND high))
           AS rows_out_of_bounds
FROM (
    SELECT *, bool_and(is_current) OVER (PARTITION BY column_name, cell) AS is_new,
           min(number) FILTER (NOT is_current) OVER (PARTITION BY column_name) AS low,
           max(number) FILTER (NOT is_current) OVER (PARTITION BY column_name) AS high
    FROM {{compared_cells}}
)
RIGHT JOIN (SELECT column_name FROM {{shop_columns}} WHERE table_name = 'orders')
    USING (column_name)
GROUP BY column_name
