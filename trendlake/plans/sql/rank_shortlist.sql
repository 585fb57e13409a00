SELECT timestamp, quote, confidence,
       CAST(row_number() OVER (PARTITION BY timestamp ORDER BY confidence DESC, quote) AS INTEGER) AS rank,
       CAST(row_number() OVER (PARTITION BY timestamp ORDER BY confidence, quote) AS INTEGER) AS rank_ascending
FROM shortlist_entries
