SELECT * EXCLUDE (value_rank, value_text, value_count), TIMESTAMP '2026-01-01' AS profiled_at,
       coalesce(string_agg(value_text || '=' || value_count, '|' ORDER BY value_rank), '')
           AS distribution
FROM {{profile_dataset}}
WHERE table_name = 'retail_orders'
GROUP BY ALL
