-- The names of the statuses that count as closed.
SELECT name FROM issue_statuses WHERE is_closed
