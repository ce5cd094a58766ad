-- Of each issue in the issue dump, its last valid line.
WITH lines AS (
  SELECT batch_id, line_no,
         list_transform(string_split(line, chr(9)), lambda field: array_to_string(
           list_transform(string_split(nullif(field, 'NULL'), '\\'),
                          lambda part: part.replace('\t', chr(9)).replace('\n', chr(10))),
           '\')) AS f,
         try_strptime(f[8], '%Y-%m-%d') AS due_date,
         try_strptime(f[10], '%Y-%m-%d %H:%M:%S') AS created_on
  FROM issue_dump
)
SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS tracker, f[3] AS project, f[4] AS priority,
       f[5] AS status, f[6] AS resolution, f[9] AS author, f[7] AS assigned_to,
       CAST(NULL AS TIMESTAMP) AS start_date, due_date, CAST(NULL AS DOUBLE) AS estimated_hours,
       created_on, batch_id, line_no
FROM lines
WHERE len(f) = 10
  AND regexp_full_match(f[1], '[0-9]{1,18}')
  AND (f[8] IS NULL OR (f[8] >= '0001' AND f[8] = strftime(due_date, '%Y-%m-%d')))
  AND f[10] >= '0001' AND f[10] = strftime(created_on, '%Y-%m-%d %H:%M:%S')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, line_no DESC) = 1
