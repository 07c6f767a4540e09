WITH cells AS {{shop_cells}}
SELECT * REPLACE ('retail_' || table_name AS table_name) FROM {{profile_of_cells}}
