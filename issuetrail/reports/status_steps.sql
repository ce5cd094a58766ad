-- The creation and the status changes of each published issue, with when the next one came.
-- uses: published_issues, status_changes
SELECT issue_id, status, created_on, row_number() OVER history AS step_no,
       lead(created_on) OVER history AS ended_on
FROM (
  SELECT id AS issue_id, 0 AS id, 0 AS detail_id, status, created_on FROM published_issues
  UNION ALL
  SELECT issue_id, id, detail_id, value, created_on FROM status_changes
  WHERE issue_id IN (SELECT id FROM published_issues)
)
WINDOW history AS (PARTITION BY issue_id ORDER BY id, detail_id)
