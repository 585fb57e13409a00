-- The distinct ticks with both sides, and how many snapshots their market has had up to each.
SELECT *, count(*) FILTER (kind = 'i') OVER (PARTITION BY market ORDER BY seq, msg_idx) AS snapshots
FROM (SELECT DISTINCT * FROM ticks)
QUALIFY bid > 0 AND ask > 0
