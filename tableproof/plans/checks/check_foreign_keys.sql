SELECT child_table, column_name, parent_table,
       count(children.child_table) AS child_rows,
       child_rows - count(parents.key_value) AS orphan_rows,
       child_rows - count(children.key_value) AS null_key_rows,
       count(DISTINCT children.key_value) FILTER (parents.key_value IS NULL) AS missing_keys,
       orphan_rows = 0 AS passed
FROM {{relations}}
LEFT JOIN {{child_keys}} AS children USING (child_table, column_name)
LEFT JOIN {{parent_keys}} AS parents USING (parent_table, key_value)
GROUP BY child_table, column_name, parent_table
