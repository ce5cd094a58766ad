-- The projects that each identifier stands for.
-- uses: project_ancestors
SELECT identifier, project_id FROM project_ancestors JOIN projects ON id = ancestor_id
