-- The details with subjects and descriptions masked.
-- uses: raw_details
SELECT d.* REPLACE (coalesce(mask, value) AS value, coalesce(mask, old_value) AS old_value)
FROM raw_details AS d
LEFT JOIN (VALUES ('attr', 'subject', '*Subject not imported*'),
                  ('attr', 'description', '*Description not imported*'))
  AS masks(property, prop_key, mask) USING (property, prop_key)
