-- Manifest of every crawl run and ticker: probed total, pages planned and
-- fetched, tick rows stored and status. Uses the ticks query as "ticks".
WITH attempts AS (
    SELECT DISTINCT ON (fetch_id) *,
           coalesce(http_status = 200, false) AND CASE WHEN json_valid(body) THEN
                json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.total') IN ('BIGINT', 'UBIGINT'), false)
                AND coalesce(json_type(body, '$.data') = 'ARRAY', false) ELSE false END AS ok
    FROM page_fetches
), probes AS (
    SELECT snapshot_ts, ticker,
           arg_min(CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) END, attempt) FILTER (WHERE ok) AS total,
           bool_or(ok) AS probe_ok
    FROM attempts WHERE stage = 'probe' GROUP BY ALL
), keys AS (
    SELECT DISTINCT snapshot_ts, ticker FROM attempts
), planned AS (
    SELECT k.snapshot_ts, k.ticker, p.total, coalesce(p.probe_ok, false) AS probe_ok,
           CAST(CASE WHEN p.total > 0 THEN p.total // 100 + 1 ELSE 0 END AS INTEGER) AS pages_planned
    FROM keys k LEFT JOIN probes p USING (snapshot_ts, ticker)
), ok_pages AS (
    SELECT snapshot_ts, ticker, count(DISTINCT page) AS pages_ok_all, list(DISTINCT page) AS pages
    FROM attempts WHERE stage = 'page' AND ok GROUP BY ALL
), counts AS (
    SELECT snapshot_ts, ticker, count(*) AS n_rows FROM ticks GROUP BY ALL
)
SELECT pl.snapshot_ts, pl.ticker, pl.total, pl.pages_planned,
       CAST(coalesce(len(list_filter(o.pages, lambda x: x < pl.pages_planned)), 0) AS INTEGER) AS pages_ok,
       CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
       CASE WHEN NOT pl.probe_ok OR pl.total IS NULL THEN 'failed'
            WHEN pl.total = 0 THEN 'empty'
            WHEN coalesce(len(list_filter(o.pages, lambda x: x < pl.pages_planned)), 0) < pl.pages_planned THEN 'partial'
            ELSE 'complete' END AS status
FROM planned pl
LEFT JOIN ok_pages o USING (snapshot_ts, ticker)
LEFT JOIN counts c USING (snapshot_ts, ticker)
