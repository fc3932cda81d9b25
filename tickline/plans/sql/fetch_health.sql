-- Attempts, errors and error rate per stage in 10-minute windows starting
-- every 5 minutes on the UTC clock, over distinct attempts.
WITH attempts AS (
    SELECT DISTINCT ON (fetch_id) stage, started_at,
           NOT (coalesce(http_status = 200, false) AND CASE WHEN json_valid(body) THEN
                json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.total') IN ('BIGINT', 'UBIGINT'), false)
                AND coalesce(json_type(body, '$.data') = 'ARRAY', false) ELSE false END) AS is_error
    FROM page_fetches
), windows AS (
    SELECT stage, is_error, time_bucket(INTERVAL 5 MINUTE, started_at) - INTERVAL 5 MINUTE * k AS window_start
    FROM attempts, range(2) AS r(k)
)
SELECT window_start, stage, CAST(count(*) AS BIGINT) AS n_attempts,
       CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS n_errors,
       count(*) FILTER (WHERE is_error) / count(*) AS error_rate
FROM windows GROUP BY window_start, stage
