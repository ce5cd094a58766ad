-- Changes whose old value differs from the value that the change before them set.
-- uses: flat_log
SELECT detail_id, id AS journal_id, issue_id, prop_key, old_value,
       lag(detail_id) OVER history AS previous_detail_id, lag(value) OVER history AS previous_value
FROM flat_log
WHERE property = 'attr'
  AND prop_key IN ('tracker_id', 'project_id', 'priority_id', 'status_id', 'assigned_to_id')
WINDOW history AS (PARTITION BY issue_id, prop_key ORDER BY id, detail_id)
QUALIFY previous_detail_id IS NOT NULL AND old_value IS DISTINCT FROM previous_value
