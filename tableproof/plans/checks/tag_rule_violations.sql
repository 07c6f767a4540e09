SELECT table_name, key_value, string_agg(rule_id, ',' ORDER BY rule_id) AS broken_rules,
       count(*)::INT AS rule_count
FROM {{judged_cells}}
WHERE is_broken AND row_no IS NOT NULL
GROUP BY table_name, row_no, key_value
