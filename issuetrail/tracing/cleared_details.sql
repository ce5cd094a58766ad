-- The details with null for empty text.
-- uses: raw_details
SELECT id, nullif(COLUMNS(['property', 'prop_key', 'value', 'old_value']), ''), detail_id
FROM raw_details
