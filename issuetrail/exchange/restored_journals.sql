-- An archive restores to exactly what was archived.
SELECT id, journalized_id, journalized_type, user_id, notes, created_on, arrived_on FROM journals
