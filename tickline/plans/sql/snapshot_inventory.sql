-- Every run with ticks, its source, folder layout and size. Uses the ticks of
-- crawl runs as "feed" and those of the archive as "archive".
WITH layouts AS (
    SELECT DISTINCT regexp_replace(regexp_extract(path, 'etl_ingest_time[=_]([^/]+)/', 1), '[^0-9]', '', 'g') AS run,
           CASE WHEN path LIKE '%etl_ingest_time=%' THEN 'hive' ELSE 'flat' END AS layout
    FROM archive_lines
), runs AS (
    SELECT snapshot_ts, 'feed' AS source, NULL AS layout, ticker FROM feed
    UNION ALL
    SELECT snapshot_ts, 'archive', layout, ticker FROM archive JOIN layouts ON run = strftime(snapshot_ts, '%Y%m%d%H%M%S')
)
SELECT snapshot_ts, source, layout, CAST(snapshot_ts - INTERVAL 9 HOUR AS DATE) AS session_date,
       count(DISTINCT ticker) AS n_tickers, count(*) AS n_rows
FROM runs GROUP BY ALL
