-- Null, masked and published values per field of the published change log.
-- uses: published_changes
SELECT property, field_name, count(*) // 2 AS n_rows,
       count(*) - count(text) AS n_null,
       count(*) FILTER (masked) AS n_masked,
       count(*) FILTER (NOT masked) AS n_published,
       CAST(coalesce(sum(strlen(text)) FILTER (NOT masked), 0) AS BIGINT) AS published_bytes,
       coalesce(max(strlen(text)) FILTER (NOT masked), 0) AS longest_bytes
FROM (
  SELECT *, text IN ('*Subject not imported*', '*Description not imported*') AS masked
  FROM (SELECT property, if(property = 'attachment', '*', prop_key) AS field_name,
               unnest([value, old_value]) AS text
        FROM published_changes WHERE detail_id IS NOT NULL)
)
GROUP BY ALL
