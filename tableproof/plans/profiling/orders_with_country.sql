-- Order rows with the lowest country among their customer's rows.
SELECT *, (SELECT min(country) FROM retail_customers AS c WHERE c.customer_id = o.customer_id)
              AS country
FROM retail_orders AS o
