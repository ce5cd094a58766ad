-- The details whose key is the id of the resolution field.
-- uses: raw_details, resolution_key
SELECT * FROM raw_details SEMI JOIN resolution_key USING (prop_key)
