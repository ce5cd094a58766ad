-- Per check, the values that should be ids and those among them that match no row.
-- uses: logged_names
WITH logged AS (
  SELECT property, prop_key,
         CASE WHEN regexp_full_match(text, '[0-9]+') THEN TRY_CAST(text AS BIGINT) END AS id
  FROM (SELECT property, prop_key,
               unnest(if(property = 'cf', [prop_key], [value, old_value])) AS text
        FROM journal_details)
  WHERE text IS NOT NULL
),
outcomes(check_name, found) AS (
  SELECT 'issues.' || u.prop_key, n.id IS NOT NULL
  FROM (UNPIVOT issues ON tracker_id, project_id, priority_id, status_id, assigned_to_id, author_id
        INTO NAME prop_key VALUE used_id) AS u
  LEFT JOIN logged_names AS n
    ON n.id = u.used_id AND n.prop_key = replace(u.prop_key, 'author', 'assigned_to')
  UNION ALL
  SELECT 'journals.journalized_id', journalized_id IN (SELECT id FROM issues)
  FROM journals WHERE journalized_type = 'Issue'
  UNION ALL
  SELECT 'journals.user_id', user_id IN (SELECT id FROM users)
  FROM journals WHERE journalized_type = 'Issue'
  UNION ALL
  SELECT 'journal_details.journal_id', journal_id IN (SELECT id FROM journals) FROM journal_details
  UNION ALL
  SELECT 'cf.prop_key', f.id IS NOT NULL
  FROM logged LEFT JOIN custom_fields AS f ON f.id = logged.id WHERE property = 'cf'
  UNION ALL
  SELECT 'attr.' || l.prop_key, n.id IS NOT NULL
  FROM logged AS l LEFT JOIN logged_names AS n ON n.prop_key = l.prop_key AND n.id = l.id
  WHERE property = 'attr'
)
SELECT check_name, count(found) AS n_checked, count(*) FILTER (NOT found) AS n_failed
FROM unnest([
  'issues.tracker_id', 'issues.project_id', 'issues.priority_id', 'issues.status_id',
  'issues.assigned_to_id', 'issues.author_id', 'journals.journalized_id', 'journals.user_id',
  'journal_details.journal_id', 'cf.prop_key', 'attr.tracker_id', 'attr.project_id',
  'attr.priority_id', 'attr.status_id', 'attr.assigned_to_id']) AS checks(check_name)
LEFT JOIN outcomes USING (check_name)
GROUP BY check_name
