-- One user setting one field to one value on ten or more issues within a minute.
-- uses: flat_log
SELECT user_id, date_trunc('minute', created_on) AS minute_start, prop_key, value,
       count(DISTINCT issue_id) AS n_issues, min(id) AS first_journal_id, max(id) AS last_journal_id
FROM flat_log
WHERE property = 'attr' AND prop_key NOT IN ('subject', 'description')
GROUP BY ALL
HAVING n_issues >= 10
