-- How often every listed or fetched ticker was fetched and traded. Uses the
-- cleaned list as "listed", the run manifest as "manifest" and the trade
-- history as "trades".
WITH fetched AS (
    SELECT ticker, count(DISTINCT snapshot_ts) AS n_runs FROM page_fetches GROUP BY ALL
), stored AS (
    SELECT ticker, count(*) AS n FROM manifest WHERE n_rows > 0 GROUP BY ALL
), traded AS (
    SELECT ticker, count(*) AS n FROM trades GROUP BY ALL
)
SELECT ticker, list_pos, coalesce(n_runs, 0) AS n_runs, coalesce(stored.n, 0) AS n_runs_with_rows, coalesce(traded.n, 0) AS n_trades,
       CASE WHEN n_runs IS NULL THEN 'never_fetched' WHEN traded.n IS NULL THEN 'never_traded' ELSE 'traded' END AS status
FROM listed FULL JOIN fetched USING (ticker) LEFT JOIN stored USING (ticker) LEFT JOIN traded USING (ticker)
