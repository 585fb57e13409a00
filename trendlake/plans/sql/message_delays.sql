-- The values whose quantiles feed_delay_quantiles estimates.
SELECT to_timestamp(floor(epoch(received_at) / 900) * 900) AS bucket,
       (epoch_us(received_at) - epoch_us(sent_at)) / 1000 AS value
FROM ${feed_messages}
WHERE sent_at IS NOT NULL
