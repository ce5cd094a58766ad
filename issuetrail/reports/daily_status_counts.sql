-- Issues per day and status.
-- uses: daily_snapshot
SELECT date, status, count(*) AS n_issues,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM daily_snapshot
GROUP BY date, status
