SELECT * FROM retail_orders ANTI JOIN retail_customers USING (customer_id)
