-- The profile of a relation `cells` that the including query defines, one row per listed value.
WITH counted AS (
    SELECT table_name, column_name, data_type, value_text, count(cells.table_name) AS n,
           if(data_type = 'double', try_cast(value_text AS DOUBLE), NULL) AS fraction,
           if(data_type LIKE '%int', try_cast(value_text AS BIGINT), NULL) AS whole
    FROM {{shop_columns}} LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
), spelled AS (
    -- Doubles are written the way Java writes them.
    SELECT * REPLACE (CASE
        WHEN isnan(fraction) THEN 'NaN'
        WHEN isinf(fraction) THEN replace(value_text, 'inf', 'Infinity')
        WHEN abs(fraction) >= 1e7 OR abs(fraction) < 1e-3 AND fraction <> 0
            THEN regexp_replace(printf('%.14e', fraction), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
        ELSE value_text END AS value_text)
    FROM counted
), summary AS (
    SELECT table_name, column_name, data_type, sum(n)::BIGINT AS total_rows,
           sum(if(value_text IS NULL, n, 0))::BIGINT AS null_count,
           coalesce(null_count / nullif(total_rows, 0) * 100, 0) AS null_percentage,
           count(value_text) AS distinct_count,
           first(value_text ORDER BY fraction, whole, value_text)
               FILTER (data_type <> 'string' AND value_text IS NOT NULL) AS min_value,
           last(value_text ORDER BY fraction, whole, value_text)
               FILTER (data_type <> 'string' AND value_text IS NOT NULL) AS max_value
    FROM spelled
    GROUP BY table_name, column_name, data_type
)
SELECT summary.*,
       if(n = 0, 0, row_number() OVER (PARTITION BY table_name, column_name
                                       ORDER BY n DESC, spelled.value_text NULLS FIRST))::INTEGER
           AS value_rank,
       if(n = 0, NULL, coalesce(spelled.value_text, '<NULL>')) AS value_text,
       n AS value_count
FROM summary JOIN spelled USING (table_name, column_name)
QUALIFY value_rank <= 10
