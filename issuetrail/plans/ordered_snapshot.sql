-- The snapshot numbered by date, highest issue id first.
-- uses: daily_snapshot
SELECT *, row_number() OVER (ORDER BY date, id DESC) AS row_no FROM daily_snapshot
