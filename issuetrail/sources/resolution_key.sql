-- The log key of the resolution field; null unless exactly one such field exists.
SELECT CASE WHEN count(*) = 1 THEN CAST(min(id) AS VARCHAR) END AS prop_key
FROM custom_fields
WHERE type = 'IssueCustomField' AND name = 'Resolution'
