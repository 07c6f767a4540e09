WITH counted AS (
    SELECT country, column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{orders_with_country}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE country)))
    GROUP BY ALL
)
SELECT country, column_name, sum(n)::BIGINT AS total_rows,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       null_count / total_rows * 100 AS null_percentage,
       count(cell) AS distinct_count, max(n) AS top_count
FROM counted
GROUP BY country, column_name
