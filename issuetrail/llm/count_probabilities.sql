-- uses: lower_cased_texts
WITH texts AS (
    SELECT
        doc_id,
        -- The CRC-32 of the id's digits, bit by bit; 3988292384 is its reversed polynomial.
        xor(4294967295, list_reduce(
            [4294967295] || flatten([
                [ascii(digit) >> shift & 1 FOR shift IN range(8)]
                FOR digit IN string_split(doc_id::VARCHAR, '')
            ]),
            lambda crc, fed: xor(crc >> 1, (xor(crc, fed) & 1) * 3988292384)
        )) % 10 = 0 AS held_out,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' end'] AS words
    FROM lower_cased_texts
    WHERE NOT is_item
),
tokens AS (SELECT doc_id, held_out, unnest(words) AS token FROM texts),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
