WITH RECURSIVE entries AS MATERIALIZED (
    SELECT e.*, row_number() OVER (PARTITION BY quote ORDER BY timestamp) AS n,
           (
               SELECT min(read_at) FROM shortlist_reads r
               WHERE r.quote = e.quote AND r.timestamp = e.timestamp AND read_at >= e.timestamp AND read_at < next_run
           ) AS read_at
    FROM (SELECT *, to_timestamp(300 * (epoch_us(timestamp) // 300000000 + 1)) AS next_run FROM shortlist_entries) e
),
-- Each quote's entries one after the other, with the instant from which the quote is free again.
turns AS (
    SELECT quote, n, false AS refused, coalesce(read_at, next_run) AS free_from FROM entries WHERE n = 1
    UNION ALL
    SELECT e.quote, e.n, timestamp < free_from, if(timestamp < free_from, free_from, coalesce(read_at, next_run))
    FROM turns t JOIN entries e ON e.quote = t.quote AND e.n = t.n + 1
)
SELECT quote, timestamp, average, target, confidence, epoch_us(timestamp) % 300000000 <> 0 AS between_runs,
       CASE WHEN refused THEN 'refused' WHEN read_at IS NULL THEN 'unread' ELSE 'read' END AS fate,
       if(refused, NULL, free_from) AS valid_to
FROM entries JOIN turns USING (quote, n)
