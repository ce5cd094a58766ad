-- The details under their published keys.
-- uses: raw_details, resolution_key
SELECT * REPLACE (
  if(prop_key = (FROM resolution_key), 'resolution',
     regexp_replace(prop_key, '^(tracker|project|priority|status|assigned_to)_id$', '\1'))
  AS prop_key)
FROM raw_details
