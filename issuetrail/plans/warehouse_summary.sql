-- Rows, distinct ids and highest id per warehouse table and day.
-- uses: published_issues, published_changes, issue_calendar
SELECT table_name, row_day, count(*) AS n_rows, count(DISTINCT id) AS n_ids, max(id) AS max_id
FROM (
  SELECT 'issues' AS table_name, CAST(created_on AS DATE) AS row_day, id FROM published_issues
  UNION ALL SELECT 'changes', CAST(created_on AS DATE), id FROM published_changes
  UNION ALL SELECT 'issuesbyday', date, id FROM issue_calendar
)
GROUP BY ALL
