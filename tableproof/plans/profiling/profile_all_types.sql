-- Values are compared as JSON, which keeps apart lists that print alike.
WITH products AS (
    SELECT * REPLACE ((weight_kg + 0e0)::FLOAT AS weight_kg) FROM retail_products
), counted AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT to_json(COLUMNS(*))::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), lowest AS (
    FROM (SELECT min(COLUMNS(*))::VARCHAR FROM products)
    UNPIVOT (low FOR column_name IN (COLUMNS(*)))
), highest AS (
    FROM (SELECT max(COLUMNS(*))::VARCHAR FROM products)
    UNPIVOT (high FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, data_type, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(null_count / nullif(total_rows, 0) * 100, 0) AS null_percentage,
       count(cell) AS distinct_count,
       coalesce(max(n), 0) AS top_count,
       coalesce(list_sum(max(n, 10)), 0)::BIGINT AS top_ten_rows,
       any_value(if(bounded, replace(replace(low, 'nan', 'NaN'), 'inf', 'Infinity'), NULL))
           AS min_value,
       any_value(if(bounded, replace(replace(high, 'nan', 'NaN'), 'inf', 'Infinity'), NULL))
           AS max_value
FROM (SELECT *, data_type SIMILAR TO '[a-z]*int|decimal.*|float|double|date' AS bounded
      FROM {{retail_columns}} WHERE table_name = 'retail_products')
LEFT JOIN counted USING (column_name)
LEFT JOIN lowest USING (column_name)
LEFT JOIN highest USING (column_name)
GROUP BY column_name, data_type
