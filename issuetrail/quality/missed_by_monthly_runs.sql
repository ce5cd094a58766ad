-- The ids that cursor loads on the first of March, April and May do not store.
-- uses: published_issues, published_changes
WITH due AS (
  SELECT 'issues' AS table_name, id, greatest(created_on, arrived_on) AS known_on
  FROM issues SEMI JOIN published_issues USING (id)
  UNION ALL
  SELECT 'changes', id, greatest(created_on, arrived_on)
  FROM journals SEMI JOIN published_changes USING (id)
)
SELECT table_name, id,
       id < max(id) FILTER (known_on < DATE '2024-05-01') OVER same_table AS is_passed
FROM due
WINDOW same_table AS (PARTITION BY table_name)
QUALIFY (known_on >= DATE '2024-03-01'
         AND id < max(id) FILTER (known_on < DATE '2024-03-01') OVER same_table)
     OR (known_on >= DATE '2024-04-01'
         AND id < max(id) FILTER (known_on < DATE '2024-04-01') OVER same_table)
     OR known_on >= DATE '2024-05-01'
