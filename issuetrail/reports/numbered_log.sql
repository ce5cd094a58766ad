-- The flattened log numbered in time order.
-- uses: flat_log
SELECT *, row_number() OVER (ORDER BY created_on, id, detail_id) AS row_no FROM flat_log
