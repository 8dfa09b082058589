WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS run
    FROM words WINDOW next AS (PARTITION BY doc ORDER BY place)
), counted AS (
    SELECT *, count(run) OVER (PARTITION BY doc, run) > 1 AS starts_repeat,
           count(*) OVER (PARTITION BY doc, word) AS uses
    FROM runs
), repeats AS (
    SELECT doc, count_if(in_repeat) AS repeat_words, max(uses) AS top_word
    FROM (
        SELECT *, bool_or(starts_repeat)
                  OVER (PARTITION BY doc ORDER BY place ROWS 2 PRECEDING) AS in_repeat
        FROM counted
    )
    GROUP BY doc
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeat_words, 0)::BIGINT AS n_repeat_words,
           len(lines) AS n_lines,
           len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
           len([w FOR w IN words IF regexp_matches(w, '\p{Lu}')
                                    AND NOT regexp_matches(w, '[\p{Ll}\p{Lt}]')]) AS n_upper_words,
           len([w FOR w IN words IF regexp_matches(w, '[\p{Cc}\x{FFFD}]')]) AS n_broken_words,
           coalesce(top_word, 0) AS n_top_word,
           len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) AS n_bullet_lines,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) AS n_cut_lines
    FROM split LEFT JOIN repeats USING (doc)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
              + 2 * (100 * n_repeat_words > 50 * n_words)::INT
              + 4 * (100 * n_symbols > 20 * n_words)::INT
              + 8 * (100 * n_letter_words < 70 * n_words)::INT
              + 16 * (100 * n_upper_words > 50 * n_words)::INT
              + 32 * (100 * n_top_word > 30 * n_words)::INT
              + 64 * (100 * n_broken_words > 5 * n_words)::INT
              + 128 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
              + 256 * (100 * n_dup_lines > 30 * n_lines)::INT
              + 512 * (100 * n_bullet_lines > 90 * n_lines)::INT
              + 1024 * (100 * n_cut_lines > 30 * n_lines)::INT
              + 2048 * (n_words > 100000)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 <> 0 AS base_failed,
       failure_bits & 127 = 0 AND bit_count(failure_bits >> 7) <= 1 AS kept,
       2 AS policy_version, failure_bits,
       n_lines, n_letter_words, n_upper_words, n_broken_words, n_top_word, n_bullet_lines,
       n_cut_lines
FROM ledger
