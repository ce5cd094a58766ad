-- The routes of statuses up to the first close, counted per tracker.
-- uses: published_issues, status_steps, closed_names
WITH steps AS (
  SELECT issue_id, step_no, coalesce(status, '?') AS name
  FROM status_steps
  QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY issue_id ORDER BY step_no)
),
closes AS (
  SELECT issue_id, min(step_no) AS last_step
  FROM status_steps WHERE status IN (FROM closed_names) GROUP BY ALL
),
routes AS (
  SELECT issue_id AS id, string_agg(name, ' > ' ORDER BY step_no) AS route
  FROM steps JOIN closes USING (issue_id) WHERE step_no <= last_step GROUP BY ALL
)
SELECT tracker, route, count(*) AS n_issues,
       count(*) / sum(count(*)) OVER (PARTITION BY tracker) AS share, min(id) AS example_id
FROM routes JOIN published_issues USING (id)
GROUP BY tracker, route
