SELECT * EXCLUDE (run_at) FROM ${kept_candles}
