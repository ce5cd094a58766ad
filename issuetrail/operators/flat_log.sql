-- Issue journals with their details, unaltered.
SELECT j.id, j.journalized_id AS issue_id, j.created_on, j.user_id, j.notes,
       d.property, d.prop_key, d.value, d.old_value, d.id AS detail_id
FROM journals AS j
LEFT JOIN journal_details AS d ON d.journal_id = j.id
WHERE j.journalized_type = 'Issue'
