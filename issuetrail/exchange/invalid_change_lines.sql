-- The lines of the change dump that cannot be loaded.
-- uses: checked_change_lines
SELECT batch_id, line_no, reason, line, n_deliveries
FROM checked_change_lines
WHERE reason IS NOT NULL
