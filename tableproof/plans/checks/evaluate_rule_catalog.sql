WITH counted AS (
    SELECT rule_id, count(row_no) AS total_rows, count(row_no) FILTER (is_broken) AS violation_count
    FROM {{judged_cells}}
    GROUP BY rule_id
)
SELECT rule_id, total_rows, violation_count,
       CASE WHEN total_rows IS NULL THEN 'invalid'
            WHEN 100 * violation_count <= coalesce(nullif(max_violation_pct, 'NaN'), 0) * total_rows
                THEN 'pass'
            ELSE 'fail'
       END AS verdict
FROM quality_rules LEFT JOIN counted USING (rule_id)
