-- The earliest and latest logged value of each custom field on each issue.
-- uses: flat_log
SELECT issue_id, f.id AS field_id, f.name AS field_name,
       first(old_value ORDER BY l.id, detail_id) FILTER (old_value <> '') AS earliest_old_value,
       last(nullif(value, '') ORDER BY l.id, detail_id) AS latest_value,
       last(created_on ORDER BY l.id, detail_id) AS changed_on,
       count(*) AS n_changes
FROM flat_log AS l
JOIN custom_fields AS f ON CAST(f.id AS VARCHAR) = l.prop_key AND f.type = 'IssueCustomField'
WHERE property = 'cf'
GROUP BY ALL
