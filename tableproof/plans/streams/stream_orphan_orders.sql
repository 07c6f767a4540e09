SELECT customer_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       min(load_ts) AS first_load, max(load_ts) AS last_load
FROM retail_orders ANTI JOIN retail_customers USING (customer_id)
GROUP BY customer_id
