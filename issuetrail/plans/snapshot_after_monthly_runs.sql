-- The snapshot that cursor loads on the first of March, April and May leave behind.
-- uses: published_issues, published_changes, issue_calendar, tracked_changes
WITH due AS (
  SELECT 'issue' AS kind, id, greatest(created_on, arrived_on) AS known_on
  FROM issues SEMI JOIN published_issues USING (id)
  UNION ALL
  SELECT 'journal', id, greatest(created_on, arrived_on)
  FROM journals SEMI JOIN published_changes USING (id)
),
cursors AS (
  SELECT kind,
         coalesce(max(id) FILTER (known_on < DATE '2024-03-01'), 0) AS after_first,
         coalesce(max(id) FILTER (known_on < DATE '2024-04-01'), 0) AS after_second
  FROM due GROUP BY kind
),
loaded AS (
  SELECT kind, id,
         CASE WHEN known_on < DATE '2024-03-01' THEN DATE '2024-03-01'
              WHEN known_on < DATE '2024-04-01' AND id > after_first THEN DATE '2024-04-01'
              WHEN known_on < DATE '2024-05-01' AND id > after_second THEN DATE '2024-05-01'
         END AS run_day
  FROM due JOIN cursors USING (kind)
),
candidates AS (
  SELECT i.*, l.run_day AS loaded_on, runs.run_day
  FROM issue_calendar AS i
  JOIN loaded AS l ON l.kind = 'issue' AND l.id = i.id
  JOIN (VALUES (DATE '2024-03-01'), (DATE '2024-04-01'), (DATE '2024-05-01')) AS runs(run_day)
    ON i.date < runs.run_day AND l.run_day <= runs.run_day
),
-- A day is written by the first run after it that has any snapshot row to write.
written AS (
  SELECT * FROM candidates AS c
  WHERE run_day = (SELECT min(run_day) FROM (SELECT DISTINCT run_day FROM candidates)
                   WHERE run_day > c.date)
),
winners AS (
  SELECT i.*, c.prop_key, c.value, c.created_on AS changed_on
  FROM written AS i
  LEFT JOIN (tracked_changes AS c JOIN loaded AS l ON l.kind = 'journal' AND l.id = c.id)
    ON c.issue_id = i.id AND c.created_on <= i.date AND l.run_day <= i.run_day
  QUALIFY row_number() OVER (
    PARTITION BY i.id, i.date, c.prop_key ORDER BY c.id DESC, c.detail_id DESC) = 1
)
SELECT id, date,
       coalesce(max(value) FILTER (prop_key = 'tracker'), max(tracker)) AS tracker,
       coalesce(max(value) FILTER (prop_key = 'project'), max(project)) AS project,
       coalesce(max(value) FILTER (prop_key = 'priority'), max(priority)) AS priority,
       coalesce(max(value) FILTER (prop_key = 'status'), max(status)) AS status,
       coalesce(max(value) FILTER (prop_key = 'assigned_to'), max(assigned_to)) AS assigned_to,
       coalesce(max(value) FILTER (prop_key = 'resolution'), max(resolution)) AS resolution,
       created_on, greatest(created_on, max(changed_on)) AS updated_on
FROM winners
GROUP BY id, date, created_on
