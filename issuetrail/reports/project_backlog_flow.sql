-- Each project's open issues per day, compared with the day before.
-- uses: open_issue_days
SELECT project, date,
       count(*) FILTER (today) AS n_open,
       count(*) FILTER (NOT yesterday) AS n_entered,
       count(*) FILTER (NOT today) AS n_left
FROM (
  SELECT project, id, date + shift AS date, min(shift) = 0 AS today, max(shift) = 1 AS yesterday
  FROM (SELECT *, unnest([0, 1]) AS shift FROM open_issue_days)
  GROUP BY ALL
)
WHERE date <= DATE '2024-04-30'
GROUP BY ALL
