-- The keys are cut into steps of 0.5%, and defect k hits steps k and k + 1.
WITH stepped AS (
    SELECT *, (dense_rank() OVER (ORDER BY payment_id) - 1)
              // (SELECT (count(DISTINCT payment_id) + 199) // 200 FROM retail_payments) AS step
    FROM retail_payments
)
SELECT payment_id,
       CASE WHEN step IN (1, 2) THEN NULL WHEN step = 0 THEN 999999999 ELSE order_id END
           AS order_id,
       if(step IN (2, 3), -1, amount) AS amount,
       if(step IN (5, 6), 'INVALID_METHOD', method) AS method,
       if(step IN (3, 4), TIMESTAMP '2099-01-01', paid_at)
           - INTERVAL (if(step IN (4, 5), 1, 0)) DAY AS paid_at,
       CASE WHEN step IN (0, 6) THEN 1 WHEN step < 6 THEN 2 ELSE 0 END AS hit_count,
       false AS is_copy
FROM stepped
UNION ALL SELECT * EXCLUDE (step), 0, true FROM stepped WHERE step IN (6, 7)
