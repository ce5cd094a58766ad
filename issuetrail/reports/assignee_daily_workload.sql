-- Open issues per day and assignee, ranked within the day.
-- uses: open_issue_days
SELECT date, assigned_to, count(*) AS n_open, count(DISTINCT project) AS n_projects,
       min(created_on) AS oldest_created_on,
       rank() OVER (PARTITION BY date ORDER BY count(*) DESC) AS place
FROM open_issue_days
WHERE assigned_to IS NOT NULL
GROUP BY date, assigned_to
