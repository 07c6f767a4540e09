SELECT i AS payment_id,
       (i - 1) % (SELECT count(*) FROM retail_orders) + 1 AS order_id,
       round(50 + (17 * i % 9950) / 100, 2) AS amount,
       ['CARD', 'UPI', 'NET_BANKING', 'WALLET'][(i - 1) % 4 + 1] AS method,
       TIMESTAMP '2024-01-01 14:00:00' + INTERVAL (i % 730) DAY AS paid_at
FROM (SELECT row_number() OVER () AS i FROM retail_payments)
