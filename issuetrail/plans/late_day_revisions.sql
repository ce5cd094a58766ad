-- The snapshot rows before April that differ from those built from what had arrived by then.
-- uses: daily_snapshot, issue_calendar, tracked_changes
WITH winners AS (
  SELECT i.*, c.prop_key, c.value, c.created_on AS changed_on
  FROM issue_calendar AS i
  LEFT JOIN (
    SELECT * FROM tracked_changes
    WHERE id IN (SELECT id FROM journals WHERE arrived_on < DATE '2024-04-01')
  ) AS c ON c.issue_id = i.id AND c.created_on <= i.date
  WHERE i.id IN (SELECT id FROM issues WHERE arrived_on < DATE '2024-04-01')
  QUALIFY row_number() OVER (
    PARTITION BY i.id, i.date, c.prop_key ORDER BY c.id DESC, c.detail_id DESC) = 1
),
first_snapshot AS (
  SELECT id, date,
         coalesce(max(value) FILTER (prop_key = 'tracker'), max(tracker)),
         coalesce(max(value) FILTER (prop_key = 'project'), max(project)),
         coalesce(max(value) FILTER (prop_key = 'priority'), max(priority)),
         coalesce(max(value) FILTER (prop_key = 'status'), max(status)),
         coalesce(max(value) FILTER (prop_key = 'assigned_to'), max(assigned_to)),
         coalesce(max(value) FILTER (prop_key = 'resolution'), max(resolution)),
         created_on, greatest(created_on, max(changed_on))
  FROM winners
  GROUP BY id, date, created_on
)
SELECT revised.*, if(f.id IS NULL, 'inserted', 'updated') AS revision
FROM (FROM daily_snapshot WHERE date < DATE '2024-04-01' EXCEPT FROM first_snapshot) AS revised
LEFT JOIN first_snapshot AS f ON f.id = revised.id AND f.date = revised.date
