-- The name under which each user is shown.
SELECT id, CASE WHEN login = '' THEN lastname ELSE login END AS name FROM users
