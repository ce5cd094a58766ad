-- The ids that monthly cursor loads pass, and the issues whose snapshot days they leave wrong.
-- uses: missed_by_monthly_runs, snapshot_after_monthly_runs, daily_snapshot
SELECT table_name, id, 'missing' AS problem FROM missed_by_monthly_runs WHERE is_passed
UNION ALL
SELECT DISTINCT 'issuesbyday', id,
       if(id IN (SELECT id FROM snapshot_after_monthly_runs), 'different', 'missing')
FROM (FROM daily_snapshot EXCEPT FROM snapshot_after_monthly_runs)
