WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [
            line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS passage
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
judged AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows
),
covered AS (
    SELECT doc_id
    FROM judged
    QUALIFY bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
