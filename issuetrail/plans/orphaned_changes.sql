-- Published changes whose issue is not published, counted per issue.
-- uses: published_issues, published_changes
SELECT issue_id, count(*) AS n_rows, count(DISTINCT id) AS n_journals, max(id) AS last_id,
       if(issue_id IN (SELECT id FROM issues), 'not_exported', 'deleted') AS reason
FROM published_changes
WHERE issue_id NOT IN (SELECT id FROM published_issues)
GROUP BY issue_id
