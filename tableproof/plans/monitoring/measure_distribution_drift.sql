-- Each month is set beside a whole copy of the base period.
WITH later AS (
    SELECT date_trunc('month', paid_at)::DATE AS paid_month, 1 AS own, method, amount
    FROM retail_payments
    WHERE paid_at >= TIMESTAMP '2025-01-01'
), paired AS (
    SELECT * FROM later
    UNION ALL SELECT unnest((SELECT list(DISTINCT paid_month) FROM later)), 0, method, amount
              FROM retail_payments WHERE paid_at < TIMESTAMP '2025-01-01'
), method_gaps AS (
    SELECT paid_month, sum(own) AS n,
           sum(own) / sum(sum(own)) OVER whole
               - sum(1 - own) / nullif(sum(sum(1 - own)) OVER whole, 0) AS gap
    FROM paired
    GROUP BY paid_month, method
    WINDOW whole AS (PARTITION BY paid_month)
), amount_gaps AS (
    SELECT paid_month,
           sum(own) OVER so_far / nullif(sum(own) OVER whole, 0)
               - sum(1 - own) OVER so_far / nullif(sum(1 - own) OVER whole, 0) AS gap
    FROM paired
    WHERE isfinite(amount)
    WINDOW whole AS (PARTITION BY paid_month), so_far AS (PARTITION BY paid_month ORDER BY amount)
)
SELECT *
FROM (SELECT paid_month, sum(n)::BIGINT AS row_count, sum(abs(gap)) / 2 AS method_distance
      FROM method_gaps GROUP BY ALL)
LEFT JOIN (SELECT paid_month, max(abs(gap)) AS amount_distance FROM amount_gaps GROUP BY ALL)
    USING (paid_month)
