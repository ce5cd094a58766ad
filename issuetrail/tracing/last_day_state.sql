-- The last day of the snapshot.
-- uses: daily_snapshot
SELECT * EXCLUDE (date) FROM daily_snapshot WHERE date = DATE '2024-04-30'
