SELECT i AS customer_id,
       'customer' || i || '@example.com' AS email,
       ['IN', 'US', 'GB', 'DE', 'AU', 'SG'][(i - 1) % 6 + 1] AS country,
       TIMESTAMP '2024-01-01' + INTERVAL (i % 730) DAY AS created_at
FROM (SELECT row_number() OVER () AS i FROM retail_customers)
