WITH fields AS (
    SELECT source_name, unnest([1, 2, 3, 4, 5, 6]) AS field_position,
           trim(unnest(string_split(raw_line, ',')), ' ') AS field
    FROM order_feed
    WHERE len(string_split(raw_line, ',')) = 6
), counted AS (
    SELECT source_name, field_position,
           count(*) FILTER (field = '') AS empty_count,
           count(*) FILTER (field SIMILAR TO '-?\d{1,18}') AS integer_count,
           count(*) FILTER (field SIMILAR TO '-?\d{1,18}\.\d+') AS decimal_count,
           count(*) FILTER (field SIMILAR TO '\d{4}-\d\d-\d\d') AS date_count,
           count(*) FILTER (field SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AS timestamp_count,
           count(*) FILTER (field <> '') AS filled
    FROM fields
    GROUP BY ALL
)
SELECT * EXCLUDE (filled),
       filled - integer_count - decimal_count - date_count - timestamp_count AS other_count,
       CASE WHEN filled = 0 THEN 'string'
            WHEN 10 * integer_count >= 9 * filled THEN 'integer'
            WHEN 10 * decimal_count >= 9 * filled THEN 'decimal'
            WHEN 10 * date_count >= 9 * filled THEN 'date'
            WHEN 10 * timestamp_count >= 9 * filled THEN 'timestamp'
            ELSE 'string'
       END AS inferred_type
FROM counted
