-- Issues on the last day for every subset of project, tracker and resolution.
-- uses: daily_snapshot, closed_names
SELECT CAST(grouping(project, tracker, resolution) AS INTEGER) AS rolled_up,
       project, tracker, resolution, count(*) AS n_issues,
       count(*) FILTER (status IN (FROM closed_names)) AS n_closed,
       count(DISTINCT assigned_to) AS n_assignees
FROM daily_snapshot
WHERE date = DATE '2024-04-30'
GROUP BY CUBE (project, tracker, resolution)
HAVING count(*) > 0
