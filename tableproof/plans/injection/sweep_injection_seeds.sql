SELECT seed_offset::INTEGER AS seed_offset, defect_type, count(key_value) AS selected_key_count,
       min(key_value) AS first_key, max(key_value) AS last_key,
       coalesce(sum(row_count), 0)::BIGINT AS affected_row_count
FROM (SELECT *, unnest(range(10)) AS seed_offset FROM {{standard_defects}}) AS defects
LEFT JOIN {{numbered_keys}} AS numbered
    ON numbered.table_name = defects.table_name
    AND key_position BETWEEN base + seed_offset AND base + seed_offset + 99
GROUP BY ALL
