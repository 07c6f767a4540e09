-- Every cell of the four tables as text, with a number for its row. Adding zero removes -0.0.
SELECT table_name, row_no, column_name, value_text
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
      FROM (SELECT * REPLACE (unit_price + 0e0 AS unit_price, amount + 0e0 AS amount)
            FROM {{scan_tables}}))
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
SEMI JOIN {{shop_columns}} USING (table_name, column_name)
