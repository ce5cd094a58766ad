-- The details with names in place of logged ids.
-- uses: raw_details, logged_names
SELECT d.* EXCLUDE (holds_ids, ids)
         REPLACE (if(holds_ids, new_name.name, value) AS value,
                  if(holds_ids, old_name.name, old_value) AS old_value)
FROM (
  SELECT *,
         property = 'attr' AND prop_key IN (
           'tracker_id', 'project_id', 'priority_id', 'status_id', 'assigned_to_id') AS holds_ids,
         [CASE WHEN regexp_full_match(text, '[0-9]+') THEN TRY_CAST(text AS BIGINT) END
          FOR text IN [value, old_value]] AS ids
  FROM raw_details
) AS d
LEFT JOIN logged_names AS new_name ON new_name.prop_key = d.prop_key AND new_name.id = ids[1]
LEFT JOIN logged_names AS old_name ON old_name.prop_key = d.prop_key AND old_name.id = ids[2]
