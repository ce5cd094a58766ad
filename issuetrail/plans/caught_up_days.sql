-- The snapshot days after 14 April, with the run of at most eleven days that writes each.
-- uses: daily_snapshot, published_issues
WITH resumed AS (
  SELECT if(min(created_on) <= DATE '2024-04-14', DATE '2024-04-15', CAST(min(created_on) AS DATE))
           AS first_day
  FROM published_issues
)
SELECT s.*, CAST((date - first_day) // 11 + 1 AS INTEGER) AS run_no
FROM daily_snapshot AS s JOIN resumed ON date >= first_day
