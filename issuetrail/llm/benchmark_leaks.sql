-- uses: lower_cased_texts
WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lower_cased_texts
),
item_windows AS (
    SELECT DISTINCT item_id, size, unnest([words[i:i + size - 1] FOR i IN starts]) AS passage
    FROM (
        SELECT *, least(len(words), 10) AS size, range(1, len(words) - size + 2) AS starts
        FROM texts
        WHERE is_item AND len(words) > 0
    )
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
    WHERE NOT is_item
),
ahead AS (
    SELECT *, list(word) OVER next AS words
    FROM placed
    WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM ahead JOIN item_windows ON word = passage[1] AND words[1:size] = passage
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
