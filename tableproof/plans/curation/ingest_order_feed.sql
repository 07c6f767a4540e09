-- A time is valid if it reads back exactly as it was written.
WITH split AS (
    SELECT line_id, [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS f
    FROM order_feed
), judged AS (
    SELECT line_id,
           CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'field_count'
                WHEN list_bool_or([id NOT SIMILAR TO '[0-9]{1,18}' FOR id IN f[1:2]]) THEN 'bad_id'
                WHEN list_bool_or([
                    strftime(try_strptime(t, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                        IS DISTINCT FROM t OR t LIKE '0000%'
                    FOR t IN [f[3], f[4], f[6]]]) THEN 'bad_time'
                WHEN f[1] IS NULL OR f[6] IS NULL THEN 'missing_required'
           END AS reject_reason,
           if(reject_reason IS NULL, f, NULL) AS good
    FROM split
)
SELECT line_id, good[1]::BIGINT AS order_id, good[2]::BIGINT AS customer_id,
       good[3]::TIMESTAMP AS order_date, good[4]::TIMESTAMP AS shipped_date, good[5] AS status,
       good[6]::TIMESTAMP AS load_ts, reject_reason
FROM judged
