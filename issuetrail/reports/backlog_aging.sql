-- The ages of open issues per day and priority.
-- uses: open_issue_days
SELECT date, priority, count(*) AS n_open,
       count(*) FILTER (age < 7) AS n_under_7,
       count(*) FILTER (age BETWEEN 7 AND 29) AS n_7_to_29,
       count(*) FILTER (age >= 30) AS n_30_plus,
       CAST(median(age) AS DOUBLE) AS median_age, CAST(max(age) AS INTEGER) AS max_age
FROM (SELECT *, date - CAST(created_on AS DATE) AS age FROM open_issue_days)
GROUP BY ALL
