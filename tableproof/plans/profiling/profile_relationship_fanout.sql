WITH fanouts AS (
    SELECT child_table, column_name, key_value, count(children.key_value) AS fanout
    FROM {{relations}}
    JOIN {{parent_keys}} USING (parent_table)
    LEFT JOIN {{child_keys}} AS children USING (child_table, column_name, key_value)
    GROUP BY ALL
)
SELECT child_table, column_name,
       if(fanout = 0, 0, 2 ** floor(log2(greatest(fanout, 1))))::BIGINT AS bucket_floor,
       count(*) AS parent_keys, sum(fanout)::BIGINT AS child_rows, max(fanout) AS max_fanout,
       first(key_value ORDER BY fanout DESC, key_value) AS heaviest_key
FROM fanouts
GROUP BY ALL
