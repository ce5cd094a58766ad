-- Rows, highest id and last day of each warehouse table after a full refresh.
-- uses: warehouse_summary
SELECT table_name, CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS n_rows,
       coalesce(max(max_id), 0) AS max_id, max(row_day) AS last_day
FROM unnest(['issues', 'changes', 'issuesbyday']) AS tables(table_name)
LEFT JOIN warehouse_summary USING (table_name)
GROUP BY table_name
