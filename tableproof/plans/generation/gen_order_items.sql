SELECT (i - 1) % (SELECT count(*) FROM retail_orders) + 1 AS order_id,
       (i - 1) % 500 + 1 AS product_id,
       (i % 5 + 1)::INTEGER AS quantity,
       round(10 + (13 * i % 9900) / 100, 2) AS unit_price
FROM (SELECT row_number() OVER () AS i FROM retail_order_items)
