-- The length of every stay in a status.
-- uses: status_steps
SELECT issue_id, status,
       greatest(0, date_diff('second', created_on, coalesce(ended_on, TIMESTAMP '2024-05-01')))
         AS seconds,
       ended_on IS NOT NULL AS has_ended
FROM status_steps
