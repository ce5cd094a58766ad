-- Issues open on the last day on which nothing has happened for 30 days.
-- uses: open_issue_days, published_changes
SELECT *, CAST(DATE '2024-04-30' - CAST(last_activity AS DATE) AS INTEGER) AS idle_days
FROM (
  SELECT s.id, s.project, s.status, s.assigned_to,
         max(greatest(s.created_on, c.created_on)) AS last_activity
  FROM open_issue_days AS s
  LEFT JOIN published_changes AS c ON c.issue_id = s.id AND c.created_on <= s.date
  WHERE s.date = DATE '2024-04-30'
  GROUP BY ALL
)
WHERE idle_days >= 30
