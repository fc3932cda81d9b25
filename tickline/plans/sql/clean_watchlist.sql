-- The watchlist file as unique tickers in line order, numbered from 0 and
-- split into batches of fifty.
WITH cleaned AS (
    SELECT line_no, regexp_replace(line, '^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$', '', 'g') AS ticker
    FROM watchlist_lines
), kept AS (
    SELECT ticker, min(line_no) AS line_no FROM cleaned WHERE ticker <> '' GROUP BY ticker
)
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS list_pos, ticker,
       CAST((row_number() OVER (ORDER BY line_no) - 1) // 50 AS INTEGER) AS batch_no
FROM kept
