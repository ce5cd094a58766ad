-- Each issue's first comment by someone other than its author.
SELECT i.id, j.id AS journal_id, j.user_id AS responder_id,
       date_diff('second', i.created_on, j.created_on) AS wait_seconds
FROM issues AS i
LEFT JOIN journals AS j
  ON j.journalized_id = i.id AND j.journalized_type = 'Issue' AND j.user_id <> i.author_id
 AND j.notes <> '' AND j.created_on >= i.created_on
WHERE i.created_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY j.created_on, j.id) = 1
