-- The first and the first non-empty old value per issue and log key.
-- uses: flat_log
SELECT issue_id, prop_key,
       first(old_value ORDER BY id, detail_id) AS first_old_value,
       first(old_value ORDER BY id, detail_id) FILTER (old_value <> '') AS first_nonempty_old_value
FROM flat_log WHERE detail_id IS NOT NULL
GROUP BY ALL
