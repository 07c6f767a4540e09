-- The columns of the five retail tables, with Spark's names for their types.
WITH renamed AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_position,
           lower(data_type).replace('varchar', 'string').replace('integer', 'int')
               .replace('timestamp', 'timestamp_ntz').replace('blob', 'binary')
               .replace(', ', ',').replace(' ', ':') AS name
    FROM information_schema.columns
    WHERE table_name IN ('retail_customers', 'retail_orders', 'retail_order_items',
                         'retail_payments', 'retail_products')
)
SELECT * EXCLUDE (name),
       regexp_replace(regexp_replace(name, 'struct\((.*)\)', 'struct<\1>'), '(.*)\[\]', 'array<\1>')
           AS data_type
FROM renamed
