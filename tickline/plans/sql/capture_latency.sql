-- Seconds from a trade to the first run that shows it. Uses the trade history
-- of the crawl runs as "trades".
WITH delays AS (
    SELECT ticker, session_date, epoch(first_seen) - epoch(session_date + TRY_CAST(t AS TIME)) AS delay FROM trades
)
SELECT ticker, session_date, count(*) AS n_trades, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (delay < 0) AS n_after_start
FROM delays GROUP BY ALL
