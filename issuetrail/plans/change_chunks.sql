-- The published changes in chunks of a fifth, at least 300 rows, that end with whole journals.
-- uses: published_changes
WITH RECURSIVE ranked AS (
  SELECT id, row_number() OVER (ORDER BY id) AS row_no, count(*) OVER (ORDER BY id) AS through,
         count(*) OVER () AS total
  FROM published_changes
),
chunks(chunk_no, after_id, last_id, through) AS (
  SELECT 0, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
  UNION ALL
  SELECT c.chunk_no + 1, c.last_id, r.id, r.through
  FROM chunks AS c JOIN ranked AS r
    ON c.through < total AND r.row_no = least(total, c.through + greatest(300, ceil(total / 5)))
)
SELECT chunk_no, after_id, last_id, count(*) AS n_rows, count(DISTINCT id) AS n_journals
FROM chunks JOIN published_changes ON id > after_id AND id <= last_id
GROUP BY ALL
