-- Journals and comments per project in one-hour windows that start every half hour.
SELECT window_start, project_id, count(*) AS n_journals, count(*) FILTER (notes <> '') AS n_comments
FROM (
  SELECT i.project_id, j.notes,
         time_bucket(INTERVAL 30 MINUTE, j.created_on) - to_minutes(unnest([0, 30])) AS window_start
  FROM journals AS j LEFT JOIN issues AS i ON i.id = j.journalized_id
  WHERE j.journalized_type = 'Issue'
)
GROUP BY ALL
