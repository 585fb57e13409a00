SELECT * FROM shortlist_entries ANTI JOIN shortlist_reads USING (quote, timestamp)
