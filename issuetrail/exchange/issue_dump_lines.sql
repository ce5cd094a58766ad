-- Each published issue as a dump line.
-- uses: published_issues
SELECT id,
       array_to_string(
         list_transform(
           [CAST(id AS VARCHAR), tracker, project, priority, status, resolution, assigned_to,
            strftime(due_date, '%Y-%m-%d'), author, strftime(created_on, '%Y-%m-%d %H:%M:%S')],
           lambda field: coalesce(
             field.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n'), 'NULL')),
         chr(9)) AS line
FROM published_issues
