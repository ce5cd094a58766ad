-- Issues filed and closed per project and week.
-- uses: issue_outcomes
WITH dated AS (
  SELECT project, date_trunc('week', created_on) AS filed, date_trunc('week', closed_on) AS closed
  FROM issue_outcomes
),
weeks AS (
  SELECT project,
         unnest(generate_series(min(least(filed, closed)), TIMESTAMP '2024-04-29', INTERVAL 7 DAY))
           AS week
  FROM dated GROUP BY project
),
counts AS (
  SELECT w.project, CAST(week AS DATE) AS week_start,
         count(*) FILTER (filed = week) AS n_created, count(*) FILTER (closed = week) AS n_closed
  FROM weeks AS w JOIN dated AS d ON d.project IS NOT DISTINCT FROM w.project
  GROUP BY ALL
)
SELECT *, CAST(sum(n_created - n_closed) OVER by_week AS BIGINT) AS net_total,
       avg(n_closed) OVER (by_week ROWS 3 PRECEDING) AS closed_trend
FROM counts
WINDOW by_week AS (PARTITION BY project ORDER BY week_start)
