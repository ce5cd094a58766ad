-- Every issue as it is now, with names in place of ids.
-- uses: user_names
SELECT i.id,
       (SELECT name FROM trackers WHERE id = i.tracker_id) AS tracker,
       (SELECT name FROM projects WHERE id = i.project_id) AS project,
       (SELECT name FROM enumerations WHERE id = i.priority_id) AS priority,
       (SELECT name FROM issue_statuses WHERE id = i.status_id) AS status,
       (SELECT name FROM user_names WHERE id = i.assigned_to_id) AS assigned_to,
       (SELECT name FROM user_names WHERE id = i.author_id) AS author
FROM issues AS i
