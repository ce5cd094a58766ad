-- The change lines that stand, as a change log in which line numbers order a journal's rows.
-- uses: standing_change_lines
SELECT *, line_no AS detail_id FROM standing_change_lines
