-- Open issues with a due date per day and project, and how late they are.
-- uses: open_issue_days, published_issues, published_changes
WITH dated AS (
  SELECT s.date, s.project,
         CASE WHEN c.id IS NULL THEN CAST(i.due_date AS DATE)
              WHEN regexp_full_match(c.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND c.value >= '0001'
              THEN TRY_CAST(c.value AS DATE) END AS due
  FROM open_issue_days AS s
  JOIN published_issues AS i ON i.id = s.id
  LEFT JOIN published_changes AS c
    ON c.issue_id = s.id AND c.property = 'attr' AND c.prop_key = 'due_date'
   AND c.created_on <= s.date
  QUALIFY row_number() OVER (PARTITION BY s.id, s.date ORDER BY c.id DESC, c.detail_id DESC) = 1
)
SELECT date, project, count(*) AS n_with_due, count(*) FILTER (due < date) AS n_overdue,
       CAST(sum(greatest(date - due, 0)) AS BIGINT) AS overdue_days
FROM dated WHERE due IS NOT NULL
GROUP BY ALL
