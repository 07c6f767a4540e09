SELECT write_mode, write_mode = 'error' AS refused,
       defect_log.* REPLACE (affected_row_count::BIGINT AS affected_row_count)
FROM unnest(['append', 'ignore', 'error']) AS modes(write_mode), defect_log
UNION ALL
SELECT write_mode, false, defect_id, table_name, column_name, defect_type, affected_row_count,
       'run_002', TIMESTAMP '2026-01-02'
FROM unnest(['append', 'overwrite']) AS modes(write_mode),
     {{standard_defects}} JOIN {{sweep_injection_seeds}} USING (defect_type)
WHERE seed_offset = 7
