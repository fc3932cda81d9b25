-- Distinct trades of every run, and how many it showed first and last. Uses
-- all ticks as "ticks" and the trade history as "trades".
WITH places AS (
    SELECT snapshot_ts, ticker, t, p, v, a, ba, sa,
           CASE WHEN a IS NULL THEN row_number() OVER (PARTITION BY snapshot_ts, ticker, t, p, v, a, ba, sa ORDER BY feed_pos) ELSE 1 END AS occ
    FROM ticks
), held AS (
    SELECT snapshot_ts, count(*) AS n_trades FROM (SELECT DISTINCT * FROM places) GROUP BY ALL
)
SELECT snapshot_ts, n_trades,
       (SELECT count(*) FROM trades WHERE first_seen = snapshot_ts) AS n_new,
       (SELECT count(*) FROM trades WHERE last_seen = snapshot_ts) AS n_last
FROM held
