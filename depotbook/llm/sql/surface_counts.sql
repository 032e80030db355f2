WITH words AS {{document_words}},
totals AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word)) AS word_chars,
           sum(len(regexp_extract_all(word, '[#*$%&|<>]'))) AS n_symbols
    FROM words GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(word_chars, 0)::BIGINT AS word_chars,
       coalesce(n_symbols, 0)::BIGINT AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       coalesce(n_words, 0) < 50 OR 100 * coalesce(covered.n, 0) > 50 * n_words AS base_failed
FROM documents LEFT JOIN totals USING (doc_id) LEFT JOIN covered USING (doc_id)
LEFT JOIN lines USING (doc_id)
