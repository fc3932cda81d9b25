-- Large-trade flag recomputed: a side and price times volume of at least
-- 200,000,000, against the feed's flag, over "ticks".
SELECT snapshot_ts, ticker, feed_pos, CAST(p * v AS DECIMAL(38,2)) AS notional,
       coalesce(a IS NOT NULL AND p * v >= 200000000, false) AS hl_calc,
       coalesce(a IS NOT NULL AND p * v >= 200000000, false) = hl AS hl_ok
FROM ticks
