-- Each project's topmost ancestor and the names that lead down from it.
-- uses: project_ancestors
WITH tops AS (
  SELECT project_id, arg_max(ancestor_id, distance) AS root_id, max(distance) AS depth,
         last(parent_id ORDER BY distance) AS beyond,
         string_agg(name, ' / ' ORDER BY distance DESC) AS name_path
  FROM project_ancestors JOIN projects ON id = ancestor_id
  GROUP BY project_id
)
SELECT id,
       CASE WHEN root_id IS NULL THEN 'cyclic' WHEN beyond IS NULL THEN 'rooted' ELSE 'orphaned' END
         AS placement,
       root_id, depth, name_path
FROM projects
LEFT JOIN (FROM tops ANTI JOIN projects ON id = beyond) ON project_id = id
