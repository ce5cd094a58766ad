-- The attributes that differ between the first and the last day of April.
-- uses: daily_snapshot
WITH cells AS (
  SELECT id, date, attribute, value
  FROM (FROM daily_snapshot WHERE date IN (DATE '2024-04-01', DATE '2024-04-30'))
  UNPIVOT INCLUDE NULLS (
    value FOR attribute IN (tracker, project, priority, status, assigned_to, resolution))
)
SELECT a.id, a.attribute, b.value AS value_before, a.value AS value_after, b.id IS NULL AS is_new
FROM cells AS a
LEFT JOIN cells AS b ON b.id = a.id AND b.attribute = a.attribute AND b.date = DATE '2024-04-01'
WHERE a.date = DATE '2024-04-30' AND a.value IS DISTINCT FROM b.value
