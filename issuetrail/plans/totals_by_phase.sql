-- What the three tables hold when created, loaded monthly, repaired, purged and refreshed again.
-- uses: missed_by_monthly_runs, snapshot_after_monthly_runs, daily_snapshot
WITH sized AS (
  SELECT 'issues' AS table_name, id, true AS has_issue,
         strlen(concat(tracker, project, priority, status, resolution, author, assigned_to)) AS size
  FROM published_issues
  UNION ALL
  SELECT 'changes', id, issue_id IN (SELECT id FROM published_issues),
         strlen(concat("user", notes, property, prop_key, value, old_value))
  FROM published_changes
  UNION ALL
  SELECT 'issuesbyday', id, true,
         strlen(concat(tracker, project, priority, status, assigned_to, resolution))
  FROM daily_snapshot
),
phased AS (
  SELECT 'loaded' AS phase, table_name, id, size
  FROM sized ANTI JOIN missed_by_monthly_runs USING (table_name, id)
  WHERE table_name <> 'issuesbyday'
  UNION ALL
  SELECT 'loaded', 'issuesbyday', id,
         strlen(concat(tracker, project, priority, status, assigned_to, resolution))
  FROM snapshot_after_monthly_runs
  UNION ALL SELECT 'repaired', table_name, id, size FROM sized
  UNION ALL SELECT unnest(['purged', 'rerun']), table_name, id, size FROM sized WHERE has_issue
),
cells AS (
  SELECT phase, unnest(['issues', 'changes', 'issuesbyday']) AS table_name
  FROM unnest(['created', 'loaded', 'repaired', 'purged', 'rerun']) AS phases(phase)
)
SELECT phase, table_name, count(id) AS n_rows, count(DISTINCT id) AS n_ids,
       coalesce(max(id), 0) AS max_id, CAST(coalesce(sum(size), 0) AS BIGINT) AS text_bytes
FROM cells LEFT JOIN phased USING (phase, table_name)
GROUP BY phase, table_name
