SELECT * REPLACE (
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
)
FROM (
    SELECT false AS is_item, doc_id, text FROM documents
    UNION ALL BY NAME
    SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
)
