-- The keys that the standard defects hit under seed 42.
SELECT defect_type, table_name, key_position, key_value, row_count
FROM {{standard_defects}} JOIN {{numbered_keys}} USING (table_name)
WHERE key_position - base - 2 BETWEEN 0 AND 99
