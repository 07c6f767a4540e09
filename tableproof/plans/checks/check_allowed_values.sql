WITH categories AS (
    SELECT 'retail_customers' AS table_name, 'country' AS column_name, country AS bad_value,
           customer_id AS key_value, ['IN', 'US', 'GB', 'DE', 'AU', 'SG'] AS allowed
    FROM retail_customers
    UNION ALL SELECT 'retail_orders', 'status', status, order_id,
                     ['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED']
              FROM retail_orders
    UNION ALL SELECT 'retail_payments', 'method', method, payment_id,
                     ['CARD', 'UPI', 'NET_BANKING', 'WALLET']
              FROM retail_payments
)
SELECT table_name, column_name, bad_value, count(*) AS row_count,
       count(DISTINCT key_value) AS key_count, min(key_value) AS first_key,
       if(bad_value SIMILAR TO '[ -~]*' AND upper(trim(bad_value, ' ')) IN allowed,
          upper(trim(bad_value, ' ')), NULL) AS suggested_value
FROM categories
WHERE bad_value NOT IN allowed
GROUP BY ALL
