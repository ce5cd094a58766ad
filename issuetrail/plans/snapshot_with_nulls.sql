-- The snapshot, with null wherever the winning change, or else the first old value, is null.
-- uses: daily_snapshot, tracked_changes, flat_log
WITH empty_at_first AS (
  SELECT issue_id, left(prop_key, -3) AS prop_key
  FROM flat_log
  WHERE prop_key IN ('tracker_id', 'project_id', 'priority_id', 'status_id', 'assigned_to_id')
  GROUP BY issue_id, flat_log.prop_key
  HAVING first(old_value IS NULL ORDER BY id, detail_id)
),
evidence AS (
  SELECT issue_id, prop_key, id, detail_id, created_on, value FROM tracked_changes
  UNION ALL SELECT issue_id, prop_key, 0, 0, TIMESTAMP '0001-01-01', NULL FROM empty_at_first
),
unset AS (
  SELECT id, date, list(prop_key) AS keys
  FROM (
    SELECT s.id, s.date, e.prop_key
    FROM daily_snapshot AS s JOIN evidence AS e ON e.issue_id = s.id AND e.created_on <= s.date
    GROUP BY ALL
    HAVING arg_max(e.value IS NULL, (e.id, e.detail_id))
  )
  GROUP BY ALL
)
SELECT id, date,
       if('tracker' IN keys, NULL, tracker) AS tracker,
       if('project' IN keys, NULL, project) AS project,
       if('priority' IN keys, NULL, priority) AS priority,
       if('status' IN keys, NULL, status) AS status,
       if('assigned_to' IN keys, NULL, assigned_to) AS assigned_to,
       if('resolution' IN keys, NULL, resolution) AS resolution,
       created_on, updated_on
FROM daily_snapshot LEFT JOIN unset USING (id, date)
