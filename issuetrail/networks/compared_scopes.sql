-- The projects that six pairs of include and exclude lists cover.
-- uses: subtree_members
WITH scopes(scope_name, included, excluded) AS (
  VALUES ('all', NULL, NULL), ('two_trees', 'platform,storefront', NULL),
         ('pruned', 'platform', 'platform-legacy'), ('all_but', NULL, 'platform'),
         ('cancelled', 'platform', 'platform'), ('unmatched', 'no-such, storefront', NULL)
),
members AS (
  SELECT scope_name, project_id FROM scopes JOIN subtree_members
    ON included IS NULL OR list_contains(string_split(included, ','), identifier)
  EXCEPT
  SELECT scope_name, project_id FROM scopes JOIN subtree_members
    ON list_contains(string_split(excluded, ','), identifier)
)
SELECT scope_name, count(project_id) AS n_projects,
       string_agg(project_id, ',' ORDER BY project_id) AS id_list
FROM scopes LEFT JOIN members USING (scope_name)
GROUP BY scope_name
