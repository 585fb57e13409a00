-- The standings at the default instant.
WITH seen AS (SELECT *, TIMESTAMPTZ '2024-03-05 12:00:00+00' AS as_of FROM candles)
FROM ${standings}
