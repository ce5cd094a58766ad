-- Changes per tracked attribute, old value and new value.
-- uses: tracked_changes
SELECT prop_key, old_value, value, count(*) AS n_changes, count(DISTINCT issue_id) AS n_issues,
       count(*) / sum(count(*)) OVER (PARTITION BY prop_key, old_value) AS share
FROM tracked_changes
GROUP BY prop_key, old_value, value
