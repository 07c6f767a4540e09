-- Always clips ten times; once a clip drops nothing, neither do those after it.
WITH RECURSIVE kept AS (
    SELECT 0 AS clip_no, method, amount FROM retail_payments WHERE abs(amount) < 1e9
    UNION ALL
    SELECT clip_no + 1, method, amount
    FROM kept
    WHERE clip_no < 10
    WINDOW same AS (PARTITION BY method)
    QUALIFY abs(amount - avg(amount) OVER same) <= 3.000000000003 * stddev_pop(amount) OVER same
         OR min(amount) OVER same = max(amount) OVER same
)
SELECT method,
       (count(DISTINCT count(*)) OVER (PARTITION BY method) - 1)::INTEGER AS round_count,
       count(*) AS kept_rows, max(count(*)) OVER (PARTITION BY method) - count(*) AS dropped_rows,
       min(amount) AS low_value, max(amount) AS high_value,
       favg(amount) AS mean_value, stddev_pop(amount) AS stddev_value
FROM kept
GROUP BY method, clip_no
QUALIFY clip_no = 10
