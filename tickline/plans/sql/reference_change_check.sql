-- Change and change ratio against the published reference price (NULL
-- prices ignored, one price only when a single distinct value remains),
-- the ratio rounded to one decimal with halves away from zero, over "ticks".
WITH refs AS (
    SELECT session_date, ticker, CASE WHEN min(ref_price) = max(ref_price) THEN min(ref_price) END AS ref
    FROM ref_prices WHERE ref_price IS NOT NULL GROUP BY ALL
), dated AS (
    SELECT *, CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE) AS session_date FROM ticks
), calc AS (
    SELECT d.snapshot_ts, d.ticker, d.feed_pos, d.session_date, r.ref, d.cp, d.rcp,
           CAST(d.p - r.ref AS DECIMAL(18,2)) AS cp_calc
    FROM dated d LEFT JOIN refs r USING (session_date, ticker)
), ratio AS (
    SELECT *, CASE WHEN ref <> 0 THEN
               CAST(sign(cp_calc) * sign(ref) * floor((20 * abs(cp_calc) + abs(ref)) / (2 * abs(ref))) / 10 AS DECIMAL(18,2))
           END AS rcp_calc
    FROM calc
)
SELECT snapshot_ts, ticker, feed_pos, session_date, ref, cp_calc, rcp_calc,
       cp_calc = cp AS cp_ok, rcp_calc = rcp AS rcp_ok
FROM ratio
