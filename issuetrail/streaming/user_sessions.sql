-- Each user's runs of journals that are at most 30 minutes apart.
WITH paused AS (
  SELECT user_id, created_on, notes,
         created_on > lag(created_on) OVER (PARTITION BY user_id ORDER BY created_on)
           + INTERVAL 30 MINUTE AS after_pause
  FROM journals WHERE journalized_type = 'Issue'
),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_on) AS number
  FROM paused
)
SELECT user_id, min(created_on) AS session_start, max(created_on) AS session_end,
       count(*) AS n_journals, count(*) FILTER (notes <> '') AS n_comments
FROM numbered
GROUP BY user_id, number
