-- The name in braces is replaced by the list of stop words.
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM placed WINDOW own AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows QUALIFY count(three) OVER (PARTITION BY row_id, three) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY 1
), stops AS (
    SELECT row_id, count(*) AS n FROM placed
    WHERE translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          IN (SELECT unnest({stop_words}))
    GROUP BY 1
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(regexp_extract_all(whole, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(whole, '[0-9[:punct:]]')) AS n_non_letters,
           coalesce(stops.n, 0) AS n_stop,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '^[\x20\x09-\x0D]*([-*] |[•◦▪])'))) AS n_bullets,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_ellipses
    FROM split LEFT JOIN covered USING (row_id) LEFT JOIN stops USING (row_id)
), judged AS (
    SELECT *, ((n_words < 50)::INT
               + 2 * (100 * n_repeat_words > 50 * n_words)::INT
               + 4 * (100 * n_symbols > 10 * n_words)::INT
               + 8 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
               + 16 * (n_dup_lines >= 5 AND 100 * n_dup_lines > 30 * n_lines)::INT
               + 32 * (100 * n_capitals > 50 * (word_chars - n_non_letters))::INT
               + 64 * (100 * n_non_letters > 30 * word_chars)::INT
               + 128 * (n_stop < 2)::INT
               + 256 * (100 * n_bullets > 90 * n_lines)::INT
               + 512 * (100 * n_ellipses > 30 * n_lines)::INT)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failures & 3) != 0 AS base_failed, failures = 0 AS kept, failures
FROM judged
