-- Exact nearest-rank latency percentiles per crawl run and stage over
-- distinct attempts with a response: the value at rank ceil(q * n).
WITH attempts AS (
    SELECT DISTINCT ON (fetch_id) snapshot_ts, stage, fetch_id,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS latency
    FROM page_fetches WHERE http_status IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_ts, stage ORDER BY latency, fetch_id) AS rn,
           count(*) OVER (PARTITION BY snapshot_ts, stage) AS n
    FROM attempts
)
SELECT snapshot_ts, stage, CAST(n AS BIGINT) AS n,
       max(latency) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       max(latency) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90,
       max(latency) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99,
       max(latency) AS max
FROM ranked GROUP BY snapshot_ts, stage, n
