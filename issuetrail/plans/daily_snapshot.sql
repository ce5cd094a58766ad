-- Every issue's tracked attributes at the start of each day.
-- uses: issue_calendar, tracked_changes
WITH winners AS (
  SELECT i.*, c.prop_key, c.value, c.created_on AS changed_on
  FROM issue_calendar AS i
  LEFT JOIN tracked_changes AS c ON c.issue_id = i.id AND c.created_on <= i.date
  QUALIFY row_number() OVER (
    PARTITION BY i.id, i.date, c.prop_key ORDER BY c.id DESC, c.detail_id DESC) = 1
)
SELECT id, date,
       coalesce(max(value) FILTER (prop_key = 'tracker'), max(tracker)) AS tracker,
       coalesce(max(value) FILTER (prop_key = 'project'), max(project)) AS project,
       coalesce(max(value) FILTER (prop_key = 'priority'), max(priority)) AS priority,
       coalesce(max(value) FILTER (prop_key = 'status'), max(status)) AS status,
       coalesce(max(value) FILTER (prop_key = 'assigned_to'), max(assigned_to)) AS assigned_to,
       coalesce(max(value) FILTER (prop_key = 'resolution'), max(resolution)) AS resolution,
       created_on, greatest(created_on, max(changed_on)) AS updated_on
FROM winners
GROUP BY id, date, created_on
