-- Ticks equal to a newer tick of the same run and ticker on all ten fields
-- (side compared null-safely), over "ticks".
SELECT snapshot_ts, ticker, feed_pos, first_feed_pos FROM (
    SELECT snapshot_ts, ticker, feed_pos,
           min(feed_pos) OVER (PARTITION BY snapshot_ts, ticker, p, v, cp, rcp, a, ba, sa, hl, pcp, t) AS first_feed_pos
    FROM ticks
) WHERE feed_pos > first_feed_pos
