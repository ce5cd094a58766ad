-- The issues of a scoped refresh, with their current project.
-- uses: scoped_issues
SELECT id, project_id, created_on FROM issues SEMI JOIN scoped_issues USING (id)
