SELECT defect_type AS window_name, key_position, key_value, row_count
FROM {{hit_keys}}
WHERE table_name = 'orders'
