SELECT table_name, column_name,
       coalesce(string_agg(value_text || '=' || value_count, '|' ORDER BY value_rank), '')
           AS distribution
FROM {{profile_dataset}}
GROUP BY ALL
