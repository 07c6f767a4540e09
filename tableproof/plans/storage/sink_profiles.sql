SELECT * EXCLUDE (value_rank, value_text, value_count),
       TIMESTAMP '2026-01-01' AS profiled_at, max(value_rank) AS listed_values
FROM {{profile_dataset}}
GROUP BY ALL
