-- The moves of each issue's due date.
-- uses: flat_log
WITH moves AS (
  SELECT issue_id, id, detail_id,
         [CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
               THEN TRY_CAST(text AS DATE) END FOR text IN [old_value, value]] AS due
  FROM flat_log WHERE property = 'attr' AND prop_key = 'due_date'
)
SELECT issue_id, count(*) AS n_changes,
       count(*) FILTER (due[2] > due[1]) AS n_postponed,
       count(*) FILTER (due[2] < due[1]) AS n_advanced,
       CAST(coalesce(sum(due[2] - due[1]), 0) AS BIGINT) AS net_days,
       last(due[2] ORDER BY id, detail_id) AS last_due
FROM moves
GROUP BY issue_id
