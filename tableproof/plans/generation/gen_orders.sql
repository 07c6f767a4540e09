SELECT i AS order_id,
       (i - 1) % (SELECT count(*) FROM retail_customers) + 1 AS customer_id,
       placed_at AS order_date,
       CASE WHEN status IN ('SHIPPED', 'DELIVERED')
            THEN placed_at + INTERVAL (i % 7 + 1) DAY END AS shipped_date,
       status,
       placed_at + INTERVAL 12 HOUR AS load_ts
FROM (
    SELECT i, TIMESTAMP '2024-01-01' + INTERVAL (i % 730) DAY AS placed_at,
           ['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'][(i - 1) % 4 + 1] AS status
    FROM (SELECT row_number() OVER () AS i FROM retail_orders)
)
