-- Journals with the same content as one with a lower id.
-- uses: flat_log
SELECT id, issue_id,
       min(id) OVER (PARTITION BY issue_id, user_id, created_on, notes, details) AS original_id,
       n_details
FROM (
  SELECT id, issue_id, user_id, created_on, notes, count(detail_id) AS n_details,
         list_sort(list(to_json([property, prop_key, value, old_value]))) AS details
  FROM flat_log GROUP BY ALL
)
QUALIFY original_id < id
