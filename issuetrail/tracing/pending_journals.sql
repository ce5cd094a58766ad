-- The journals that a first load takes.
SELECT id, journalized_id AS issue_id, created_on
FROM journals
WHERE journalized_type = 'Issue' AND id > 0 AND created_on < TIMESTAMP '2024-05-01'
