-- Tickers closing above, below or at their reference price per session,
-- from the closing trade (order t, ba + sa, p) of the trade history "trades".
WITH closing AS (
    SELECT ticker, session_date, arg_max(cp, (t, ba + sa, p, v, a, occ)) AS close_cp
    FROM trades GROUP BY ALL
)
SELECT session_date, CAST(count(*) FILTER (WHERE close_cp > 0) AS BIGINT) AS n_up,
       CAST(count(*) FILTER (WHERE close_cp < 0) AS BIGINT) AS n_down,
       CAST(count(*) FILTER (WHERE close_cp = 0) AS BIGINT) AS n_unchanged
FROM closing GROUP BY session_date
