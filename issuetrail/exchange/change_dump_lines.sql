-- Each published change as a dump line.
-- uses: published_changes
SELECT id, detail_id,
       array_to_string(
         list_transform(
           [CAST(id AS VARCHAR), CAST(issue_id AS VARCHAR), "user", to_base64(encode(notes)),
            property, prop_key, to_base64(encode(value)), to_base64(encode(old_value)),
            strftime(created_on, '%Y-%m-%d %H:%M:%S')],
           lambda field: coalesce(
             field.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n'), 'NULL')),
         chr(9)) AS line
FROM published_changes
