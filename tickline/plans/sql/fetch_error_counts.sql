-- Requests, attempts, failed attempts and never-successful requests per
-- crawl run and stage.
WITH attempts AS (
    SELECT DISTINCT ON (fetch_id) *,
           coalesce(http_status = 200, false) AND CASE WHEN json_valid(body) THEN
                json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.total') IN ('BIGINT', 'UBIGINT'), false)
                AND coalesce(json_type(body, '$.data') = 'ARRAY', false) ELSE false END AS ok
    FROM page_fetches
), reqs AS (
    SELECT snapshot_ts, ticker, stage, page, count(*) AS attempts,
           count(*) FILTER (WHERE NOT ok) AS errors, bool_or(ok) AS succeeded
    FROM attempts GROUP BY ALL
)
SELECT snapshot_ts, stage, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(sum(attempts) AS BIGINT) AS n_attempts, CAST(sum(errors) AS BIGINT) AS n_errors,
       CAST(count(*) FILTER (WHERE NOT succeeded) AS BIGINT) AS n_failed
FROM reqs GROUP BY ALL
