-- Typed ticks of every crawl run and ticker from the landed fetch log: the
-- first valid status-200 attempt of each page, elements numbered across
-- pages in page order. DuckDB dialect; tables are views named after them.
WITH attempts AS (
    SELECT DISTINCT ON (fetch_id) * FROM page_fetches
), valid_pages AS (
    SELECT fetch_id, snapshot_ts, ticker, page, attempt, body
    FROM attempts
    WHERE stage = 'page' AND http_status = 200
      AND CASE WHEN json_valid(body) THEN
              json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.total') IN ('BIGINT', 'UBIGINT'), false)
              AND coalesce(json_type(body, '$.data') = 'ARRAY', false)
          ELSE false END
), chosen AS (
    SELECT * FROM valid_pages
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, ticker, page ORDER BY attempt, fetch_id) = 1
), sized AS (
    SELECT *, CAST(json_array_length(body, '$.data') AS BIGINT) AS n FROM chosen
), placed AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY snapshot_ts, ticker ORDER BY page
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM sized
), elements AS (
    SELECT snapshot_ts, ticker, off,
           unnest(json_extract(body, '$.data[*]')) AS e,
           unnest(range(n)) AS i
    FROM placed
), typed AS (
    SELECT snapshot_ts, ticker, CAST(off + i AS BIGINT) AS feed_pos,
           TRY_CAST(json_extract_string(e, '$.p') AS DECIMAL(18,2)) AS p,
           TRY_CAST(json_extract_string(e, '$.v') AS BIGINT) AS v,
           TRY_CAST(json_extract_string(e, '$.cp') AS DECIMAL(18,2)) AS cp,
           TRY_CAST(json_extract_string(e, '$.rcp') AS DECIMAL(18,2)) AS rcp,
           nullif(json_extract_string(e, '$.a'), '') AS a,
           TRY_CAST(json_extract_string(e, '$.ba') AS DECIMAL(18,2)) AS ba,
           TRY_CAST(json_extract_string(e, '$.sa') AS DECIMAL(18,2)) AS sa,
           CASE json_extract_string(e, '$.hl') WHEN 'true' THEN true WHEN 'false' THEN false END AS hl,
           TRY_CAST(json_extract_string(e, '$.pcp') AS DECIMAL(18,2)) AS pcp,
           json_extract_string(e, '$.t') AS t
    FROM elements
)
SELECT * FROM typed
WHERE p IS NOT NULL AND v IS NOT NULL AND cp IS NOT NULL AND rcp IS NOT NULL AND ba IS NOT NULL
  AND sa IS NOT NULL AND hl IS NOT NULL AND pcp IS NOT NULL AND t IS NOT NULL
