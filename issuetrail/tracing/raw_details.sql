-- The details under the column names of the change log.
SELECT journal_id AS id, property, prop_key, value, old_value, d.id AS detail_id
FROM journal_details AS d
