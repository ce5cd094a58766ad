-- Every published journal with the state of its issue right after it.
-- uses: published_issues, published_changes, tracked_changes
WITH cells AS (
  SELECT j.*, i.prop_key, i.at_creation
  FROM (SELECT DISTINCT id, issue_id, "user", created_on FROM published_changes) AS j
  JOIN (FROM published_issues UNPIVOT INCLUDE NULLS (at_creation FOR prop_key IN (
          tracker, project, priority, status, assigned_to, resolution))) AS i ON i.id = j.issue_id
),
settings AS (
  SELECT issue_id, prop_key, id, last(value ORDER BY detail_id) AS value
  FROM tracked_changes GROUP BY ALL
),
shown AS (
  SELECT c.id, c.issue_id, c."user", c.created_on, c.prop_key, coalesce(value, at_creation) AS value
  FROM cells AS c
  ASOF LEFT JOIN settings AS s
    ON s.issue_id = c.issue_id AND s.prop_key = c.prop_key AND s.id <= c.id
)
PIVOT shown
ON prop_key IN ('tracker', 'project', 'priority', 'status', 'assigned_to', 'resolution')
USING max(value)
