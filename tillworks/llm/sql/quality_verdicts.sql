WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, first, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward
        || ' ' || lead(word, 3) OVER onward || ' ' || lead(word, 4) OVER onward AS content
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS first, unnest(words) AS word FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY first)
    QUALIFY content IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT first + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(5) shifts(shift)
    GROUP BY doc_id
), lines AS (
    SELECT *, trim(regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) AS normal
    FROM (SELECT doc_id, source, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line FROM texts)
), hosts AS (
    SELECT source, count(DISTINCT text) AS host_documents FROM texts GROUP BY source
), judged_lines AS (
    SELECT doc_id, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS worded,
        normal != '' AND count(DISTINCT digest) OVER (PARTITION BY l.source, normal)
            > greatest(4, if(length(normal) < 25, 0.002 * host_documents, 0)) AS removed
    FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
), by_line AS (
    SELECT doc_id, count(*) FILTER (worded) - count(DISTINCT line) FILTER (worded) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines, coalesce(sum(length(line)) FILTER (removed), 0)::BIGINT AS n_removed_chars
    FROM judged_lines GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        n_removed_lines, n_removed_chars,
        n_removed_lines > 0 AND (100 * n_removed_chars > 70 * length(text) OR length(text) - n_removed_chars < 40) AS depleted
    FROM texts JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, NOT (base_failed OR depleted) AS kept,
    n_removed_lines, n_removed_chars
FROM measured
