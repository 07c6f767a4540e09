-- Order rows with the faults that several checks look for; none of the flags is null.
SELECT *,
       customer_id IS NULL AS null_customer,
       (customer_id IN (SELECT customer_id FROM retail_customers)) IS NOT TRUE AS no_customer,
       (status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED')) IS NOT TRUE AS bad_status,
       (shipped_date < order_date) IS TRUE AS early_shipping
FROM retail_orders
