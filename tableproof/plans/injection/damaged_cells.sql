-- Every cell of the four damaged tables, as text.
SELECT table_name, column_name, value_text
FROM (SELECT COLUMNS(*)::VARCHAR
      FROM (SELECT * REPLACE (unit_price + 0e0 AS unit_price, amount + 0e0 AS amount)
            FROM {{inject_suite}}))
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
SEMI JOIN {{shop_columns}} USING (table_name, column_name)
