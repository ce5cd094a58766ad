-- Every issue with the ids, due date and resolution that it had at creation.
-- uses: flat_log, resolution_key
WITH firsts AS (
  SELECT issue_id, prop_key, old_value,
         CASE WHEN regexp_full_match(old_value, '[0-9]+')
              THEN TRY_CAST(old_value AS BIGINT) END AS old_id,
         CASE WHEN regexp_full_match(old_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND old_value >= '0001'
              THEN TRY_CAST(old_value AS DATE) END AS old_date
  FROM flat_log
  QUALIFY row_number() OVER (PARTITION BY issue_id, prop_key ORDER BY id, detail_id) = 1
),
resolutions AS (
  SELECT issue_id, first(old_value ORDER BY id, detail_id) AS resolution
  FROM flat_log JOIN resolution_key USING (prop_key)
  WHERE old_value <> ''
  GROUP BY issue_id
)
SELECT i.id,
       if(t.old_value IS NULL, i.tracker_id, t.old_id) AS tracker_id,
       if(p.old_value IS NULL, i.project_id, p.old_id) AS project_id,
       if(r.old_value IS NULL, i.priority_id, r.old_id) AS priority_id,
       if(s.old_value IS NULL, i.status_id, s.old_id) AS status_id,
       if(a.old_value IS NULL, i.assigned_to_id, a.old_id) AS assigned_to_id,
       i.author_id,
       if(d.old_value IS NULL, i.due_date, d.old_date) AS due_date,
       resolutions.resolution, i.created_on
FROM issues AS i
LEFT JOIN firsts AS t ON t.issue_id = i.id AND t.prop_key = 'tracker_id'
LEFT JOIN firsts AS p ON p.issue_id = i.id AND p.prop_key = 'project_id'
LEFT JOIN firsts AS r ON r.issue_id = i.id AND r.prop_key = 'priority_id'
LEFT JOIN firsts AS s ON s.issue_id = i.id AND s.prop_key = 'status_id'
LEFT JOIN firsts AS a ON a.issue_id = i.id AND a.prop_key = 'assigned_to_id'
LEFT JOIN firsts AS d ON d.issue_id = i.id AND d.prop_key = 'due_date'
LEFT JOIN resolutions ON resolutions.issue_id = i.id
