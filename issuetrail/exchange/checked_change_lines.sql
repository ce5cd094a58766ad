-- Each distinct line of the change dump: its fields read both as plain text and as base64, and
-- the first reason why it is invalid.
WITH split AS (
  SELECT batch_id, line_no, line, count(*) AS n_deliveries,
         list_transform(string_split(line, chr(9)), lambda f: nullif(f, 'NULL')) AS raw
  FROM change_dump GROUP BY batch_id, line_no, line
),
checked AS (
  SELECT *,
         list_transform(raw, lambda f: CASE WHEN length(f) % 4 = 0
           AND regexp_full_match(f, '[A-Za-z0-9+/]*={0,2}') THEN f END) AS well_formed,
         list_transform(well_formed, lambda f: try(decode(from_base64(f)))) AS decoded,
         list_transform(raw, lambda f: array_to_string(
           list_transform(string_split(f, '\\'),
                          lambda part: part.replace('\t', chr(9)).replace('\n', chr(10))),
           '\')) AS plain
  FROM split
)
SELECT *,
       CASE WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN len(raw) <> 9 THEN 'field_count'
            WHEN NOT regexp_matches(line, '^[0-9]{1,18}\t[0-9]{1,18}\t') THEN 'bad_id'
            WHEN NOT coalesce(raw[9] >= '0001' AND length(raw[9]) = 19 AND raw[9] = strftime(
              try_strptime(raw[9], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'), false)
              THEN 'bad_time'
            WHEN list_bool_or([raw[n] IS NOT NULL AND well_formed[n] IS NULL FOR n IN [4, 7, 8]])
              THEN 'bad_base64'
            WHEN list_bool_or([raw[n] IS NOT NULL AND decoded[n] IS NULL FOR n IN [4, 7, 8]])
              THEN 'bad_utf8'
       END AS reason
FROM checked
