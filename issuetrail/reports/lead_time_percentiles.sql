-- Seconds from filing to first close, per tracker and priority.
-- uses: issue_outcomes
SELECT tracker, priority, count(*) AS n_closed, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.85) AS p85_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds
FROM (SELECT *, greatest(0, date_diff('second', created_on, closed_on)) AS seconds
      FROM issue_outcomes WHERE closed_on IS NOT NULL)
GROUP BY ALL
