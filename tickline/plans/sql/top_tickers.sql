-- The ten tickers with the greatest traded value per session, ties by
-- ticker, from the daily bars "bars".
SELECT session_date, CAST(rank AS INTEGER) AS rank, ticker, value FROM (
    SELECT session_date, ticker, value,
           row_number() OVER (PARTITION BY session_date ORDER BY value DESC, ticker) AS rank
    FROM bars
) WHERE rank <= 10
