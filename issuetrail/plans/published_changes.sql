-- The warehouse's change log: prose masked, ids named, keys renamed.
-- uses: flat_log, logged_names, resolution_key
WITH sides AS (
  SELECT id, property, prop_key, 'new' AS side, value AS text FROM journal_details
  UNION ALL SELECT id, property, prop_key, 'old', old_value FROM journal_details
),
id_keys AS (
  SELECT unnest(['tracker_id', 'project_id', 'priority_id', 'status_id', 'assigned_to_id']) AS key
),
shown AS (
  SELECT s.id, s.side,
         CASE WHEN s.property <> 'attr' THEN nullif(s.text, '')
              WHEN s.prop_key IN (FROM id_keys) THEN n.name
              WHEN s.prop_key = 'subject' THEN '*Subject not imported*'
              WHEN s.prop_key = 'description' THEN '*Description not imported*'
              ELSE nullif(s.text, '') END AS text
  FROM sides AS s
  LEFT JOIN logged_names AS n
    ON n.prop_key = s.prop_key
   AND n.id = CASE WHEN regexp_full_match(s.text, '[0-9]+') THEN TRY_CAST(s.text AS BIGINT) END
)
SELECT l.id, l.issue_id, u.name AS "user",
       CASE WHEN l.notes IS DISTINCT FROM '' THEN '**Text not imported**' END AS notes,
       nullif(l.property, '') AS property,
       CASE WHEN l.prop_key IN (FROM id_keys) THEN left(l.prop_key, -3)
            WHEN l.prop_key = (FROM resolution_key) THEN 'resolution'
            ELSE nullif(l.prop_key, '') END AS prop_key,
       new_side.text AS value, old_side.text AS old_value, l.created_on, l.detail_id
FROM flat_log AS l
LEFT JOIN user_names AS u ON u.id = l.user_id
LEFT JOIN shown AS new_side ON new_side.id = l.detail_id AND new_side.side = 'new'
LEFT JOIN shown AS old_side ON old_side.id = l.detail_id AND old_side.side = 'old'
WHERE l.id > 0 AND l.created_on < TIMESTAMP '2024-05-01'
