-- Buyer, seller and auction volume per ticker and session with the
-- normalised imbalance, from the trade history "trades".
WITH v AS (
    SELECT ticker, session_date,
           CAST(coalesce(sum(v) FILTER (WHERE a = 'BU'), 0) AS BIGINT) AS buy_volume,
           CAST(coalesce(sum(v) FILTER (WHERE a = 'SD'), 0) AS BIGINT) AS sell_volume,
           CAST(coalesce(sum(v) FILTER (WHERE a IS NULL), 0) AS BIGINT) AS auction_volume
    FROM trades GROUP BY ticker, session_date
)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0
               THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance
FROM v
