-- The pairs of issue and day that the snapshot has.
-- uses: issue_calendar
SELECT id, date FROM issue_calendar
