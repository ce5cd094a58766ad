-- The valid lines of the change dump, decoded.
-- uses: checked_change_lines
SELECT batch_id, line_no, TRY_CAST(raw[1] AS BIGINT) AS id, TRY_CAST(raw[2] AS BIGINT) AS issue_id,
       plain[3] AS "user", decoded[4] AS notes, plain[5] AS property, plain[6] AS prop_key,
       decoded[7] AS value, decoded[8] AS old_value, TRY_CAST(raw[9] AS TIMESTAMP) AS created_on
FROM checked_change_lines
WHERE reason IS NULL
