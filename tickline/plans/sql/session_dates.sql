-- Session date and event time of every tick. Uses all ticks as "ticks".
SELECT snapshot_ts, ticker, feed_pos, CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE) AS session_date,
       CASE WHEN regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE) + CAST(t AS TIME) END AS event_ts
FROM ticks
