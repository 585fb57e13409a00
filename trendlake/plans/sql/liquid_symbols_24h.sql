FROM (
    SELECT quote, unnest(['volume', 'turnover']) AS measure, unnest([day_volume, day_turnover]) AS total,
           timestamp AS newest
    FROM ${noon_standings}
    WHERE fresh
)
WHERE total > 3000
