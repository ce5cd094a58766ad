-- Fields whose last logged value is not their current value.
-- uses: flat_log
WITH last_changes AS (
  SELECT issue_id, prop_key, id AS journal_id, nullif(value, '') AS logged_value
  FROM flat_log WHERE property = 'attr'
  QUALIFY row_number() OVER (PARTITION BY issue_id, prop_key ORDER BY id DESC, detail_id DESC) = 1
),
current_values AS (
  SELECT id AS issue_id, prop_key, current_value
  FROM (SELECT id, CAST(COLUMNS('_id$|^due_date$') AS VARCHAR) FROM issues)
  UNPIVOT INCLUDE NULLS (current_value FOR prop_key IN (
    due_date, tracker_id, project_id, priority_id, status_id, assigned_to_id))
)
SELECT * FROM last_changes JOIN current_values USING (issue_id, prop_key)
WHERE logged_value IS DISTINCT FROM current_value
