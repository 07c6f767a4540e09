-- The columns of the four tables, with Spark's names for their types.
SELECT substr(table_name, length('retail_') + 1) AS table_name, column_name, column_position,
       data_type
FROM {{retail_columns}}
WHERE table_name <> 'retail_products'
