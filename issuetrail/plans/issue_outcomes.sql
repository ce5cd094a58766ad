-- Published issues with the earliest time at which they were changed to a closed status.
-- uses: published_issues, status_changes, closed_names
SELECT i.*,
       (SELECT min(c.created_on) FROM status_changes AS c
        WHERE c.issue_id = i.id AND c.value IN (FROM closed_names)) AS closed_on
FROM published_issues AS i
