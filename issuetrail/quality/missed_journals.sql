-- Journals that fall due later than one with a higher id.
SELECT id, journalized_id AS issue_id, created_on,
       CAST(greatest(created_on, arrived_on) AS DATE) + 1 AS due_day,
       min(due_day) OVER (ORDER BY id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS passed_day
FROM journals
WHERE journalized_type = 'Issue' AND id > 0
QUALIFY passed_day < due_day
