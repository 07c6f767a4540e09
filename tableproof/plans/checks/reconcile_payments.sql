WITH billed AS (
    SELECT order_id, count(*) AS n, count(*) - count(cents) AS unusable, sum(cents) AS total
    FROM (SELECT *, if(abs(unit_price) < 1e7, try_cast(round(unit_price * 100) AS BIGINT), NULL)
                        * quantity AS cents
          FROM retail_order_items)
    GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS n, count(*) - count(cents) AS unusable, sum(cents) AS total
    FROM (SELECT DISTINCT *, if(abs(amount) < 1e7, try_cast(round(amount * 100) AS BIGINT), NULL)
                                 AS cents
          FROM retail_payments)
    GROUP BY order_id
)
SELECT order_id, coalesce(billed.n, 0) AS item_rows, coalesce(paid.n, 0) AS payment_rows,
       coalesce(billed.unusable, 0) + coalesce(paid.unusable, 0) AS unusable_rows,
       coalesce(billed.total, 0)::BIGINT AS item_cents,
       coalesce(paid.total, 0)::BIGINT AS paid_cents,
       CASE WHEN item_rows = 0 THEN 'no_items'
            WHEN payment_rows = 0 THEN 'no_payment'
            WHEN unusable_rows > 0 THEN 'incomplete'
            WHEN item_cents - paid_cents > 1 THEN 'underpaid'
            WHEN paid_cents - item_cents > 1 THEN 'overpaid'
       END AS verdict
FROM billed FULL JOIN paid USING (order_id)
WHERE order_id IS NOT NULL AND verdict IS NOT NULL
