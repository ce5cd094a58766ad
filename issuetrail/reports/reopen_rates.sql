-- Closed and reopened issues per project and tracker at creation.
-- uses: published_issues, status_changes, closed_names
WITH moves AS (
  SELECT issue_id,
         coalesce(old_value IN (FROM closed_names), false) AS was_closed,
         coalesce(value IN (FROM closed_names), false) AS is_closed,
         row_number() OVER (PARTITION BY issue_id ORDER BY id, detail_id) AS step_no
  FROM status_changes
),
closed AS (
  SELECT issue_id AS id, min(step_no) AS first_closing
  FROM moves WHERE is_closed AND NOT was_closed GROUP BY ALL
),
reopenings AS (
  SELECT id, (SELECT count(*) FROM moves
              WHERE issue_id = id AND step_no > first_closing AND was_closed AND NOT is_closed) AS n
  FROM closed
)
SELECT project, tracker, count(*) AS n_issues, count(n) AS n_closed,
       count(*) FILTER (n > 0) AS n_reopened, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reopenings,
       n_reopened / nullif(n_closed, 0) AS reopen_rate
FROM published_issues LEFT JOIN reopenings USING (id)
GROUP BY project, tracker
