WITH cells AS {{compared_cells}}, learned AS (
    SELECT column_name, min(number) AS low, max(number) AS high,
           if(column_name = 'status', list(DISTINCT cell), NULL) AS allowed,
           unnest([if(count(cell) = count(*), 'not_null', NULL),
                   if(count(DISTINCT cell) = count(cell), 'unique', NULL),
                   if(column_name = 'status' AND count(DISTINCT cell) <= 10, 'allowed', NULL),
                   if(column_name <> 'status', 'at_least', NULL),
                   if(column_name <> 'status', 'at_most', NULL)]) AS rule_type
    FROM cells
    WHERE NOT is_current
    GROUP BY column_name
    HAVING count(cell) > 0
), judged AS (
    SELECT column_name, rule_type, order_id IN (SELECT order_id FROM baseline_orders) AS is_known,
           CASE rule_type WHEN 'not_null' THEN cell IS NULL
                          WHEN 'unique' THEN occurrences > 1
                          WHEN 'allowed' THEN cell NOT IN allowed
                          WHEN 'at_least' THEN number < low
                          WHEN 'at_most' THEN number > high
           END AS violates
    FROM learned
    LEFT JOIN (SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS occurrences
               FROM cells WHERE is_current) USING (column_name)
    WHERE rule_type IS NOT NULL
)
SELECT column_name, rule_type, count(*) FILTER (violates AND is_known) AS known_violations,
       count(*) FILTER (violates AND NOT is_known) AS new_violations,
       coalesce((known_violations + new_violations) / nullif(count(is_known), 0) * 100, 0)
           AS violation_pct
FROM judged
GROUP BY column_name, rule_type
