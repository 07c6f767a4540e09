-- Every row of the four tables, with its key and the standard defect that hits it, if any.
SELECT keyed.*, defect_type
FROM (SELECT *, if(table_name = 'customers', customer_id, order_id) AS key_value
      FROM {{scan_tables}}) AS keyed
LEFT JOIN {{hit_keys}} USING (table_name, key_value)
