-- Each published issue on every day that starts at or after its creation.
-- uses: published_issues
SELECT * EXCLUDE (day), CAST(day AS DATE) AS date
FROM (
  SELECT *, unnest(generate_series(date_trunc('day', created_on), TIMESTAMP '2024-04-30',
                                   INTERVAL 1 DAY)) AS day
  FROM published_issues
)
WHERE day >= created_on
