-- The published issues that a second project tree adds to the first.
-- uses: published_issues, subtree_members
WITH homes AS (SELECT id, identifier FROM issues JOIN subtree_members USING (project_id)),
narrow AS (
  SELECT id FROM published_issues JOIN homes USING (id) WHERE identifier = 'storefront'
)
SELECT *, id < (SELECT coalesce(max(id), 0) FROM narrow) AS below_cursor
FROM published_issues
WHERE id IN (SELECT id FROM homes WHERE identifier = 'platform' EXCEPT FROM narrow)
