SELECT customer_id, email, country, created_at
FROM {{damaged_rows}}
WHERE table_name = 'customers'
