-- The Kaplan-Meier curve of staying unclosed, per priority.
-- uses: issue_outcomes
WITH ages AS (
  SELECT priority, closed_on,
         CAST(greatest(0, date_diff('day', created_on, coalesce(closed_on, TIMESTAMP '2024-05-01')))
              AS INTEGER) AS age_days
  FROM issue_outcomes
),
exits AS (
  SELECT priority, age_days,
         (SELECT count(*) FROM ages AS o
          WHERE o.priority IS NOT DISTINCT FROM a.priority
            AND o.age_days >= a.age_days) AS n_at_risk,
         count(closed_on) AS n_closed, count(*) - count(closed_on) AS n_censored
  FROM ages AS a GROUP BY priority, age_days
)
SELECT *,
       product(1 - n_closed / n_at_risk) OVER (PARTITION BY priority ORDER BY age_days) AS survival
FROM exits
