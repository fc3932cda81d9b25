-- Typed ticks of the stored CSV snapshots: copies of a line once, one
-- trailing carriage return ignored, exactly ten convertible fields, run
-- time from either directory layout, ticker from the file name.
WITH lines AS (
    SELECT DISTINCT ON (path, line_no) path, line_no, regexp_replace(line, '\r$', '') AS text
    FROM archive_lines WHERE line_no > 1
), parts AS (
    SELECT path, line_no, string_split(text, ',') AS f,
           regexp_extract(path, '(?:^|/)etl_ingest_time[=_]([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})_([0-9]{2})[-_]([0-9]{2})[-_]([0-9]{2})/', ['y', 'mo', 'd', 'h', 'mi', 's'])
               AS ts,
           regexp_extract(path, '(?:^|/)data_([^/]+)\.csv$', 1) AS ticker
    FROM lines
), typed AS (
    SELECT make_timestamp(CAST(ts.y AS BIGINT), CAST(ts.mo AS BIGINT), CAST(ts.d AS BIGINT),
                          CAST(ts.h AS BIGINT), CAST(ts.mi AS BIGINT), CAST(ts.s AS DOUBLE)) AS snapshot_ts,
           ticker, CAST(line_no - 2 AS BIGINT) AS feed_pos, len(f) AS n,
           TRY_CAST(f[1] AS DECIMAL(18,2)) AS p, TRY_CAST(f[2] AS BIGINT) AS v,
           TRY_CAST(f[3] AS DECIMAL(18,2)) AS cp, TRY_CAST(f[4] AS DECIMAL(18,2)) AS rcp,
           nullif(f[5], '') AS a, TRY_CAST(f[6] AS DECIMAL(18,2)) AS ba, TRY_CAST(f[7] AS DECIMAL(18,2)) AS sa,
           CASE f[8] WHEN 'True' THEN true WHEN 'False' THEN false END AS hl,
           TRY_CAST(f[9] AS DECIMAL(18,2)) AS pcp, f[10] AS t
    FROM parts WHERE ts.y <> '' AND ticker <> ''
)
SELECT snapshot_ts, ticker, feed_pos, p, v, cp, rcp, a, ba, sa, hl, pcp, t
FROM typed
WHERE n = 10 AND p IS NOT NULL AND v IS NOT NULL AND cp IS NOT NULL AND rcp IS NOT NULL
  AND ba IS NOT NULL AND sa IS NOT NULL AND hl IS NOT NULL AND pcp IS NOT NULL
  AND regexp_matches(t, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
