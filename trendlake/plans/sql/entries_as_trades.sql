-- Every shortlist entry as a pending trade.
SELECT quote, 'USDT_' || quote AS market, timestamp AS since, target, NULL::TIMESTAMPTZ AS open_at,
       NULL::DOUBLE AS open, NULL::DOUBLE AS highest_bid, NULL::TIMESTAMPTZ AS updated_at, NULL::DOUBLE AS close
FROM shortlist_entries
