SELECT market, to_timestamp((floor(epoch(received_at) / 900) - back) * 900) AS window_start, count(*) AS frames,
       count(*) FILTER (shape = 'heartbeat') AS heartbeats, count(*) FILTER (shape = 'malformed') AS malformed,
       CAST(coalesce(sum(len(messages)), 0) AS BIGINT) AS messages,
       CAST(coalesce(sum(len(list_filter(messages, lambda m: (m ->> 0) = 'i'))), 0) AS BIGINT) AS snapshots
FROM (SELECT *, unnest([0, 1]) AS back FROM ${parsed_frames})
GROUP BY 1, 2
