SELECT table_name, column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, shape)::INTEGER
           AS shape_rank,
       shape, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
       count(DISTINCT cell) AS distinct_count, min(cell) AS example_value
FROM (
    SELECT *, cell.regexp_replace('[0-9]+', '9', 'g').regexp_replace('[A-Z]+', 'A', 'g')
                  .regexp_replace('[a-z]+', 'a', 'g') AS shape
    FROM {{text_values}}
    WHERE table_name <> 'retail_products' AND cell IS NOT NULL
)
GROUP BY table_name, column_name, shape
QUALIFY shape_rank <= 20
