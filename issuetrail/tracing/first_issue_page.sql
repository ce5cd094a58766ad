-- The 150 issues that a first capped refresh takes.
-- uses: published_issues
SELECT id, project_id, created_on FROM issues SEMI JOIN published_issues USING (id)
ORDER BY id LIMIT 150
