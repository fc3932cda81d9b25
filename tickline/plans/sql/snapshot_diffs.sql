-- Each snapshot of a ticker's session against the previous one, comparing
-- rows as multisets of (t, p, v, a, ba, sa), over "all_ticks".
WITH dated AS (
    SELECT *, CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE) AS session_date FROM all_ticks
), counts AS (
    SELECT ticker, session_date, snapshot_ts, t, p, v, a, ba, sa, count(*) AS c FROM dated GROUP BY ALL
), pairs AS (
    SELECT ticker, session_date, snapshot_ts,
           lag(snapshot_ts) OVER (PARTITION BY ticker, session_date ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT ticker, session_date, snapshot_ts FROM dated)
), matched AS (
    SELECT pr.ticker, pr.session_date, pr.snapshot_ts, pr.previous_ts,
           coalesce(n.c, 0) AS cn, coalesce(o.c, 0) AS co
    FROM pairs pr
    JOIN (SELECT DISTINCT ticker, session_date, t, p, v, a, ba, sa FROM counts) k
      ON k.ticker = pr.ticker AND k.session_date = pr.session_date
    LEFT JOIN counts n ON n.ticker = pr.ticker AND n.snapshot_ts = pr.snapshot_ts AND n.t = k.t AND n.p = k.p
         AND n.v = k.v AND n.a IS NOT DISTINCT FROM k.a AND n.ba = k.ba AND n.sa = k.sa
    LEFT JOIN counts o ON o.ticker = pr.ticker AND o.snapshot_ts = pr.previous_ts AND o.t = k.t AND o.p = k.p
         AND o.v = k.v AND o.a IS NOT DISTINCT FROM k.a AND o.ba = k.ba AND o.sa = k.sa
    WHERE pr.previous_ts IS NOT NULL
)
SELECT ticker, snapshot_ts, previous_ts, session_date,
       CAST(sum(cn - least(cn, co)) AS BIGINT) AS n_added,
       CAST(sum(co - least(cn, co)) AS BIGINT) AS n_missing,
       CAST(sum(least(cn, co)) AS BIGINT) AS n_unchanged
FROM matched GROUP BY ALL
