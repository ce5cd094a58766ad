-- Details with their issue journals, subjects and descriptions masked.
-- uses: masked_details
SELECT detail_id, id, journalized_id AS issue_id, user_id, property, prop_key, value, old_value,
       created_on
FROM masked_details JOIN journals USING (id)
WHERE journalized_type = 'Issue'
