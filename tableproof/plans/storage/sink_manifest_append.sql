SELECT defect_id, table_name, column_name, defect_type, affected_row_count, injection_run_id,
       TIMESTAMP '2026-01-01' AS injected_at, 100::BIGINT AS requested_key_count,
       selected_key_count, seed
FROM {{standard_defects}}
JOIN {{sweep_injection_seeds}} USING (defect_type)
JOIN (VALUES (2, 'run_001', NULL), (7, 'run_002', 7)) AS runs(seed_offset, injection_run_id, seed)
    USING (seed_offset)
