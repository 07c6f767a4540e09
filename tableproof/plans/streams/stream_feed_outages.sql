WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY source_name ORDER BY received_at)
                            + INTERVAL 6 HOUR AS after_pause
    FROM order_feed
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY source_name ORDER BY received_at)
                  AS spell_no
    FROM paused
)
SELECT source_name, min(received_at) AS spell_start, max(received_at) AS spell_end,
       count(*) AS line_count, count(*) FILTER (coalesce(raw_line, '') = '') AS blank_lines,
       (epoch_us(spell_start) - lag(epoch_us(spell_end)) OVER in_order) // 1000000 AS silent_seconds
FROM numbered
GROUP BY source_name, spell_no
WINDOW in_order AS (PARTITION BY source_name ORDER BY spell_no)
