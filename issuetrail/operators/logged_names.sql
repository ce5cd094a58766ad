-- The name of every id that the log can hold under each key.
-- uses: user_names
SELECT 'tracker_id' AS prop_key, id, name FROM trackers
UNION ALL SELECT 'project_id', id, name FROM projects
UNION ALL SELECT 'priority_id', id, name FROM enumerations WHERE type = 'IssuePriority'
UNION ALL SELECT 'status_id', id, name FROM issue_statuses
UNION ALL SELECT 'assigned_to_id', id, name FROM user_names
