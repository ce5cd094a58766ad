-- Priority changes per month and the project that the issue was in at the time.
-- uses: published_issues, tracked_changes
WITH levels AS (
  SELECT name, min(sort_order) AS level FROM enumerations WHERE type = 'IssuePriority' GROUP BY name
),
moves AS (
  SELECT issue_id, id, last(value ORDER BY detail_id) AS project
  FROM tracked_changes WHERE prop_key = 'project' GROUP BY ALL
)
SELECT coalesce(m.project, i.project) AS project,
       CAST(date_trunc('month', c.created_on) AS DATE) AS month_start,
       count(*) FILTER (new_level.level > old_level.level) AS n_raised,
       count(*) FILTER (new_level.level < old_level.level) AS n_lowered,
       count(*) - n_raised - n_lowered AS n_other
FROM tracked_changes AS c
JOIN published_issues AS i ON i.id = c.issue_id
ASOF LEFT JOIN moves AS m ON m.issue_id = c.issue_id AND m.id <= c.id
LEFT JOIN levels AS new_level ON new_level.name = c.value
LEFT JOIN levels AS old_level ON old_level.name = c.old_value
WHERE c.prop_key = 'priority'
GROUP BY 1, 2
