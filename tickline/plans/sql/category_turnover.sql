-- Volume and value of every category and session, by the latest response
-- that lists categories. Uses the daily bars as "bars".
WITH valid AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.category') END AS listed
    FROM category_bodies WHERE http_status = 200
), latest AS (
    SELECT listed FROM valid WHERE json_type(listed) = 'ARRAY' AND json_array_length(listed) > 0
    ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), elements AS (
    SELECT unnest(CAST(listed AS JSON[])) AS element FROM latest
), members AS (
    SELECT DISTINCT element ->> '$.name' AS name, trim(code, E' \t\r\n') AS ticker
    FROM (SELECT element, unnest(CAST(element -> '$.ListStockCode' AS VARCHAR[])) AS code FROM elements)
)
SELECT name, session_date, count(*) AS n_tickers, CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(value) AS DECIMAL(38,2)) AS value
FROM members JOIN bars USING (ticker) GROUP BY ALL
