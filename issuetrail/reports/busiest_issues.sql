-- The ten issues with the most journals in each project.
-- uses: flat_log
SELECT project_id,
       CAST(row_number() OVER (PARTITION BY project_id ORDER BY n_journals DESC, id) AS INTEGER)
         AS place,
       id, n_journals, n_comments, n_details, n_users
FROM (
  SELECT issue_id, count(DISTINCT id) AS n_journals,
         count(DISTINCT id) FILTER (notes <> '') AS n_comments,
         count(detail_id) AS n_details, count(DISTINCT user_id) AS n_users
  FROM flat_log GROUP BY issue_id
)
JOIN issues ON id = issue_id
QUALIFY place <= 10
