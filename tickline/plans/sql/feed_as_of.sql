-- The last stored feed of every ticker at noon of 15 March 2024. Uses all
-- ticks as "ticks".
SELECT * FROM ticks WHERE snapshot_ts <= TIMESTAMP '2024-03-15 12:00:00'
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY ticker)
