WITH all_rows AS (
    SELECT * REPLACE ('retail_' || table_name AS table_name, unit_price + 0e0 AS unit_price,
                      amount + 0e0 AS amount)
    FROM {{scan_tables}}
    UNION ALL BY NAME
    SELECT 'retail_products' AS table_name,
           * REPLACE (weight_kg + 0e0 AS weight_kg, to_json(tags) AS tags)
    FROM retail_products
), cells AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, cell) AS occurrences
    FROM (SELECT row_number() OVER () AS row_no,
                 if(table_name = 'retail_order_items', order_id,
                    coalesce(payment_id, order_id, customer_id, product_id)) AS key_value,
                 COLUMNS(*)::VARCHAR
          FROM all_rows)
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no, key_value))))
    SEMI JOIN {{retail_columns}} USING (table_name, column_name)
)
SELECT rule_id, rules.table_name, own.row_no, own.key_value,
       CASE
           WHEN own.cell IS NULL THEN rule_type = 'not_null'
           WHEN rule_type = 'unique' THEN own.occurrences > 1
           WHEN rule_type = 'between' THEN isnan(try_cast(own.cell AS DOUBLE))
               OR try_cast(own.cell AS DOUBLE) < nullif(low, 'NaN')
               OR try_cast(own.cell AS DOUBLE) > nullif(high, 'NaN')
           WHEN rule_type = 'allowed' THEN list_contains(allowed_values, own.cell) IS NOT TRUE
           WHEN rule_type = 'references' THEN parent.cell IS NULL
           WHEN rule_type = 'not_before' THEN own.cell < earlier.cell
       END AS is_broken
FROM {{valid_rules}} AS rules
LEFT JOIN cells AS own USING (table_name, column_name)
LEFT JOIN cells AS earlier ON earlier.row_no = own.row_no AND earlier.column_name = other_column
LEFT JOIN (SELECT DISTINCT table_name, column_name, cell FROM cells) AS parent
    ON parent.table_name = other_table AND parent.column_name = other_column
    AND parent.cell = own.cell
