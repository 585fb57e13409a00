SELECT id, s.quote IS NOT NULL AS matched, t.target AS old_target,
       if(matched, greatest(s.target, 1.0025::DOUBLE * t.target), t.target) AS target, updated_at
FROM trades t LEFT JOIN ${noon_standings} s ON s.quote = t.quote AND t.base = 'USDT' AND t.close_at IS NULL
