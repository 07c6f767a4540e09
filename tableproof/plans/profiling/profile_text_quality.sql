SELECT table_name, column_name, count(cell) AS value_count,
       min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
       avg(length(cell)) AS mean_length,
       count(*) FILTER (cell = '') AS empty_count,
       count(*) FILTER (regexp_matches(cell, '\A[ \t\n\r\x{A0}]|[ \t\n\r\x{A0}]\z'))
           AS padded_count,
       count(*) FILTER (regexp_matches(cell, '[^\x00-\x7F]')) AS non_ascii_count,
       count(*) FILTER (
           lower(trim(cell, ' ')) IN ('n/a', 'none', 'null', '<null>', 'unknown', '-')
           AND NOT regexp_matches(cell, '[^\x00-\x7F]')
       ) AS placeholder_count
FROM {{retail_columns}} LEFT JOIN {{text_values}} USING (table_name, column_name)
WHERE data_type = 'string'
GROUP BY ALL
