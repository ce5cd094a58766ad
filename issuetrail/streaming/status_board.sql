-- Issues per status, by their last logged status or else their current one.
-- uses: flat_log
WITH last_changes AS (
  SELECT issue_id,
         CASE WHEN regexp_full_match(value, '[0-9]+')
              THEN TRY_CAST(value AS BIGINT) END AS status_id
  FROM flat_log WHERE property = 'attr' AND prop_key = 'status_id'
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY id DESC, detail_id DESC) = 1
)
SELECT s.name AS status, count(*) AS n_issues, count(c.issue_id) AS n_changed
FROM issues AS i
LEFT JOIN last_changes AS c ON c.issue_id = i.id
LEFT JOIN issue_statuses AS s ON s.id = if(c.issue_id IS NULL, i.status_id, c.status_id)
GROUP BY s.name
