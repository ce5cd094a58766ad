-- The stretches of snapshot days on which an issue's tracked attributes stay the same.
-- uses: daily_snapshot
SELECT id, CAST(row_number() OVER by_day AS INTEGER) AS version_no,
       date AS valid_from, lead(date) OVER by_day AS valid_to,
       tracker, project, priority, status, assigned_to, resolution
FROM (
  SELECT *, to_json([tracker, project, priority, status, assigned_to, resolution]) AS state
  FROM daily_snapshot
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY date)
)
WINDOW by_day AS (PARTITION BY id ORDER BY date)
