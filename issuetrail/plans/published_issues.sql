-- The warehouse's issues: creation values, with names in place of ids.
-- uses: rewound_issues, user_names
SELECT r.id,
       (SELECT name FROM trackers WHERE id = r.tracker_id) AS tracker,
       (SELECT name FROM projects WHERE id = r.project_id) AS project,
       (SELECT name FROM enumerations WHERE id = r.priority_id) AS priority,
       (SELECT name FROM issue_statuses WHERE id = r.status_id) AS status,
       r.resolution,
       (SELECT name FROM user_names WHERE id = r.author_id) AS author,
       (SELECT name FROM user_names WHERE id = r.assigned_to_id) AS assigned_to,
       CAST(NULL AS TIMESTAMP) AS start_date,
       CAST(r.due_date AS TIMESTAMP) AS due_date,
       CAST(NULL AS DOUBLE) AS estimated_hours,
       r.created_on
FROM rewound_issues AS r
JOIN issues AS now ON now.id = r.id
JOIN projects AS home ON home.id = now.project_id
WHERE r.id > 0 AND r.created_on < TIMESTAMP '2024-05-01'
