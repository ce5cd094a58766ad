-- What the tables hold after each of three runs of 150 issues, 3 x 300 changes and 10 further days.
-- uses: published_issues, published_changes, issue_calendar
WITH RECURSIVE change_ranks AS (
  SELECT id, row_number() OVER (ORDER BY id) AS row_no, count(*) OVER (ORDER BY id) AS through
  FROM published_changes
),
chunks(chunk_no, n_rows) AS (
  SELECT 0, CAST(0 AS BIGINT)
  UNION ALL
  SELECT chunk_no + 1,
         (SELECT coalesce(max(through), 0) FROM change_ranks WHERE row_no <= n_rows + 300)
  FROM chunks WHERE chunk_no < 9
),
loads AS (
  SELECT 'issues' AS table_name, id, created_on,
         ceil(row_number() OVER (ORDER BY id) / 150) AS run_no
  FROM published_issues
  UNION ALL
  SELECT 'changes', id, created_on,
         (SELECT coalesce(ceil(min(chunk_no) / 3), 4) FROM chunks WHERE n_rows >= row_no)
  FROM (SELECT *, row_number() OVER (ORDER BY id) AS row_no FROM published_changes)
),
days AS (
  SELECT c.id, c.date, l.run_no
  FROM issue_calendar AS c JOIN loads AS l ON l.table_name = 'issues' AND l.id = c.id
),
bounds AS (
  SELECT r.run_no,
         min(CAST(created_on AS DATE)) FILTER (table_name = 'issues' AND l.run_no <= r.run_no)
           AS first_day,
         min(created_on) FILTER (l.run_no > r.run_no) AS first_unloaded
  FROM (VALUES (1), (2), (3)) AS r(run_no) LEFT JOIN loads AS l ON true
  GROUP BY r.run_no
),
runs(run_no, last_day) AS (
  SELECT 0, CAST(NULL AS DATE)
  UNION ALL
  SELECT b.run_no,
         (SELECT max(date) FROM days AS d
          WHERE d.run_no <= b.run_no
            AND date <= coalesce(r.last_day + 1, b.first_day) + 10
            AND coalesce(date < b.first_unloaded, true))
  FROM runs AS r JOIN bounds AS b ON b.run_no = r.run_no + 1
),
stored AS (
  SELECT r.run_no, table_name, id, CAST(created_on AS DATE) AS day
  FROM runs AS r JOIN loads AS l ON l.run_no <= r.run_no
  UNION ALL
  SELECT r.run_no, 'issuesbyday', id, date FROM runs AS r JOIN days ON date <= r.last_day
)
SELECT run_no, table_name, count(id) AS n_rows, coalesce(max(id), 0) AS max_id, max(day) AS last_day
FROM (SELECT run_no, unnest(['issues', 'changes', 'issuesbyday']) AS table_name FROM bounds)
LEFT JOIN stored USING (run_no, table_name)
GROUP BY ALL
