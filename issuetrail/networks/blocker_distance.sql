-- Each blocked open issue with the nearest open blocker that is not blocked itself.
-- uses: standing_links
WITH RECURSIVE open_issues AS (
  SELECT id FROM issues WHERE status_id NOT IN (SELECT id FROM issue_statuses WHERE is_closed)
),
blocks AS (
  SELECT src, dst FROM standing_links
  WHERE kind = 'blocks' AND src IN (FROM open_issues) AND dst IN (FROM open_issues)
),
walks(id, distance, head_id) AS (
  SELECT DISTINCT src, 0, src FROM blocks WHERE src NOT IN (SELECT dst FROM blocks)
  UNION
  SELECT dst, distance + 1, head_id FROM walks JOIN blocks ON src = id
  WHERE distance < (SELECT count(*) FROM blocks)
)
SELECT id, n_blockers, distance, head_id
FROM (SELECT dst AS id, count(*) AS n_blockers FROM blocks GROUP BY dst)
LEFT JOIN walks USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, head_id) = 1
