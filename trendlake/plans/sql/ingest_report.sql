SELECT base, quote, period, count(*) AS responses,
       count(*) FILTER (error = 'http') AS http_errors, count(*) FILTER (error = 'payload') AS bad_payloads,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_candles, last(error ORDER BY run_at, fetch_id) AS last_error
FROM ${chart_responses}
LEFT JOIN (SELECT fetch_id, count(*) AS n FROM ${chart_versions} GROUP BY fetch_id) USING (fetch_id)
GROUP BY base, quote, period
