-- What lenient decoding recovers from each base64 field of the change dump.
WITH fields AS (
  SELECT batch_id, line_no, unnest(['notes', 'value', 'old_value']) AS field_name,
         unnest([f[4], f[7], f[8]]) AS field
  FROM (SELECT DISTINCT batch_id, line_no, string_split(line, chr(9)) AS f FROM change_dump)
  WHERE len(f) = 9
),
recovered AS (
  SELECT *,
         regexp_extract_all(regexp_replace(field, '[^A-Za-z0-9+/=]', '', 'g'), '....') AS fours,
         coalesce(list_position([contains(g, '=') FOR g IN fours], true), len(fours)) AS n_read,
         coalesce(array_to_string(
           [left(hex(from_base64(replace(g, '=', 'A'))),
                 2 * greatest(length(replace(g, '=', '')) - 1, 0)) FOR g IN fours[:n_read]],
           ''), '') AS bytes_hex
  FROM fields WHERE field <> 'NULL'
)
SELECT batch_id, line_no, field_name, bytes_hex, try(decode(unhex(bytes_hex))) AS decoded,
       to_base64(unhex(bytes_hex)) <> field AS repaired
FROM recovered
