-- The cursors and waiting rows before, amid and after a first refresh on 1 April.
-- uses: published_issues, published_changes
WITH loaded_issues AS (
  SELECT coalesce(max(id), 0) AS last_id, min(created_on) AS first_created
  FROM issues SEMI JOIN published_issues USING (id)
  WHERE greatest(created_on, arrived_on) < DATE '2024-04-01'
),
loaded_changes AS (
  SELECT coalesce(max(id), 0) FROM journals SEMI JOIN published_changes USING (id)
  WHERE greatest(created_on, arrived_on) < DATE '2024-04-01'
),
phases(phase, last_issue_id, last_change_id, next_day) AS (
  SELECT 'empty', 0, 0, NULL
  UNION ALL
  SELECT 'loaded', last_id, (FROM loaded_changes), CAST(first_created AS DATE) FROM loaded_issues
  UNION ALL
  SELECT 'snapshotted', last_id, (FROM loaded_changes),
         if(first_created <= DATE '2024-03-31', DATE '2024-04-01', CAST(first_created AS DATE))
  FROM loaded_issues
)
SELECT *,
       (SELECT count(*) FROM published_issues WHERE id > last_issue_id) AS pending_issues,
       (SELECT count(*) FROM published_changes WHERE id > last_change_id) AS pending_changes
FROM phases
