-- The reference price that a session's ticks imply, beside the published one.
-- Uses all ticks as "ticks".
WITH implied AS (
    SELECT ticker, CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE) AS session_date,
           CAST(count(DISTINCT p - cp) AS INTEGER) AS n_implied, min(p - cp) AS implied
    FROM ticks GROUP BY ALL
), published AS (
    SELECT ticker, session_date, min(ref_price) AS ref
    FROM ref_prices GROUP BY ALL HAVING count(DISTINCT ref_price) = 1
)
SELECT ticker, session_date, n_implied, CASE WHEN n_implied = 1 THEN implied END AS implied_ref, ref AS published_ref,
       CASE WHEN n_implied > 1 THEN 'inconsistent_feed' WHEN ref IS NULL THEN 'missing_published'
            WHEN implied = ref THEN 'match' ELSE 'mismatch' END AS status
FROM implied LEFT JOIN published USING (ticker, session_date)
