-- Every project with itself and each of its ancestors.
WITH RECURSIVE walks(ancestor_id, project_id, visited) AS (
  SELECT id, id, [id] FROM projects
  UNION ALL
  SELECT parent.id, w.project_id, list_append(w.visited, parent.id)
  FROM walks AS w
  JOIN projects AS here ON here.id = w.ancestor_id
  JOIN projects AS parent ON parent.id = here.parent_id
  WHERE NOT list_contains(w.visited, parent.id)
)
SELECT ancestor_id, project_id, CAST(len(visited) - 1 AS INTEGER) AS distance FROM walks
