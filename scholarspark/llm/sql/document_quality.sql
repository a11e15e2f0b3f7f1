WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT row_id, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM texts),
phrases AS (
    SELECT row_id, position,
           list(word) OVER (PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed),
recurring AS (
    SELECT row_id, position FROM phrases WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1),
repeats AS (
    SELECT row_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT row_id, unnest(range(position, position + 5)) AS covered FROM recurring) GROUP BY row_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 10 * n_symbols <= n_words
           AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[A-Z]')) <= word_chars
           AND 100 * len(regexp_extract_all(body, '[\x{FFFD}\x00-\x08\x0E-\x1F]')) <= word_chars
           AND NOT contains(lower(body), 'lorem ipsum')
           AND 2 * n_dup_lines <= len(lines)
           AND 10 * len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•‣◦][ \t]')]) <= 9 * len(lines)
           AND 10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) <= 3 * len(lines) AS kept
FROM texts LEFT JOIN repeats USING (row_id)
