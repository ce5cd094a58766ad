-- The 300 lowest-id published changes, and the rest of the last journal among them.
-- uses: published_changes
SELECT id, detail_id, issue_id, created_on FROM published_changes
QUALIFY rank() OVER (ORDER BY id) <= 300
