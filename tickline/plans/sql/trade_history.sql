-- Each trade once across all ingested and archived snapshots. Uses the
-- unified tick table as "all_ticks" (snapshot_ts, ticker, feed_pos and the
-- ten tick columns).
WITH dated AS (
    SELECT *, CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE) AS session_date FROM all_ticks
), ident AS (
    SELECT *, CASE WHEN a IS NOT NULL THEN 1
                   ELSE dense_rank() OVER (PARTITION BY snapshot_ts, ticker, t, p, v, ba, sa, a IS NULL
                                           ORDER BY feed_pos DESC) END AS occ
    FROM dated
)
SELECT session_date, ticker, t, p, v, a, ba, sa, CAST(occ AS INTEGER) AS occ,
       arg_max(cp, (snapshot_ts, -feed_pos)) AS cp,
       arg_max(rcp, (snapshot_ts, -feed_pos)) AS rcp,
       arg_max(hl, (snapshot_ts, -feed_pos)) AS hl,
       arg_max(pcp, (snapshot_ts, -feed_pos)) AS pcp,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       CAST(count(DISTINCT snapshot_ts) AS BIGINT) AS n_snapshots
FROM ident
GROUP BY session_date, ticker, t, p, v, a, ba, sa, occ
