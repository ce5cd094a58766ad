-- The published issues that are now in two project trees, less one subtree.
-- uses: published_issues, subtree_members
SELECT * FROM published_issues
WHERE id IN (
  SELECT id FROM issues WHERE project_id IN (
    SELECT project_id FROM subtree_members WHERE identifier IN ('platform', 'storefront')
    EXCEPT
    SELECT project_id FROM subtree_members WHERE identifier = 'platform-legacy'))
