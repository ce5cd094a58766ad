-- Current issues and open hours of each project's subtree.
-- uses: project_ancestors
SELECT ancestor_id AS id, count(DISTINCT project_id) AS n_projects,
       count(*) FILTER (is_open AND distance = 0) AS own_open,
       count(is_open) AS subtree_issues,
       count(*) FILTER (is_open) AS subtree_open,
       coalesce(sum(estimated_hours) FILTER (is_open), 0) AS open_hours
FROM project_ancestors
LEFT JOIN (
  SELECT project_id, estimated_hours,
         status_id NOT IN (SELECT id FROM issue_statuses WHERE is_closed) AS is_open
  FROM issues
) USING (project_id)
GROUP BY ancestor_id
