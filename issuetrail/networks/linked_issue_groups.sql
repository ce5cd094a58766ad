-- Each linked issue with all issues that can be reached from it.
-- uses: standing_links
WITH RECURSIVE edges AS (
  SELECT unnest([src, dst]) AS here, unnest([dst, src]) AS there
  FROM standing_links WHERE kind IN ('duplicates', 'relates')
),
reached(id, other) AS (
  SELECT DISTINCT here, here FROM edges
  UNION
  SELECT id, there FROM reached JOIN edges ON here = other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
