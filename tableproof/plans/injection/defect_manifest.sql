SELECT defect_id, table_name, column_name, defect_type, affected_row_count,
       'run_001' AS injection_run_id, TIMESTAMP '2026-01-01' AS injected_at,
       100::BIGINT AS requested_key_count, selected_key_count
FROM {{standard_defects}} JOIN {{sweep_injection_seeds}} USING (defect_type)
WHERE seed_offset = 2
