-- Of each journal in the change dump, the valid lines of the latest file that has any.
-- uses: valid_change_lines
SELECT * FROM valid_change_lines QUALIFY batch_id = max(batch_id) OVER (PARTITION BY id)
