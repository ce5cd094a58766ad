-- The links between two different existing issues that were added and not removed again.
-- uses: flat_log
SELECT issue_id AS src, TRY_CAST(coalesce(value, old_value) AS BIGINT) AS dst, prop_key AS kind
FROM flat_log
WHERE property = 'relation' AND regexp_full_match(coalesce(value, old_value), '[0-9]+')
  AND src <> dst AND src IN (SELECT id FROM issues) AND dst IN (SELECT id FROM issues)
GROUP BY ALL
HAVING last(value ORDER BY id, detail_id) IS NOT NULL
