SELECT id, base, quote, close / nullif(open, 0) AS return_ratio, open / nullif(open_average, 0) AS entry_ratio,
       close / nullif(target, 0) AS exit_ratio, (epoch_us(close_at) - epoch_us(open_at)) / 1e6 AS held_seconds
FROM trades
WHERE close_at IS NOT NULL
