"""DuckDB reference queries over a ``documents`` view, for the results expressible in plain SQL."""

LINE_QUALITY = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, string_split(body, chr(10)) AS lines,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place:place + 2]) AS seen
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS place FROM docs)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM windows, range(3) AS steps(step) WHERE seen > 1 GROUP BY doc_id
), judged AS (
    SELECT doc_id, line,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           len(regexp_extract_all(line, '[|>·•]')) AS separators,
           length(rtrim(line, ' ')) AS size,
           length(regexp_extract(line, '(?s)^.*(?:[.!?…]["''”’»)\]]*(?:\s|$)|[。！？।؟])')) AS done,
           CASE WHEN n_words = 0 THEN NULL
                WHEN separators >= 2 AND n_words - separators <= 4 * (separators + 1)
                  OR regexp_full_match(line, '(?i)[^\pL\pN_]*(back to top|click here|contact us|'
                      || 'home|log in|next|previous|read more|sign in|sign up|skip to content)'
                      || '[^\pL\pN_]*')
                THEN 'navigation'
                WHEN length(line) <= 200 AND regexp_matches(line, '(?i)' || phrase)
                 AND regexp_matches(line, '(?i)^[^\pL\pN_]*' || phrase || '|(^|[^\pL\pN_])'
                     || '(©|browser|copyright|licen[cs]e|newsletter|site|website)(\PL|$)')
                THEN 'boilerplate'
                WHEN size - done > 0.5 * size
                  OR len(regexp_extract_all(line, '[#*$%&|<>!?=~^_{}\\]')) > 0.15::DOUBLE * size
                THEN 'punctuation' END AS fault
    FROM (
        SELECT doc_id, unnest(lines) AS line,
               '(all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum|'
               || 'privacy policy|subscribe to our|terms of service|terms of use|uses? cookies|'
               || 'conditions d''utilisation|politique de confidentialité|tous droits réservés|'
               || 'utilise des cookies|alle rechte vorbehalten|datenschutzerklärung|'
               || 'nutzungsbedingungen|verwendet cookies|política de privacidad|términos de uso|'
               || 'todos los derechos reservados|utiliza cookies)' AS phrase
        FROM docs
    )
), cleaned AS (
    SELECT doc_id,
           count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
           count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
           count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
           coalesce(length(string_agg(line, chr(10)) FILTER (fault IS NULL)), 0) AS chars_left
    FROM judged GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(repeats.n, 0) AS n_repeat_words, cleaned.* EXCLUDE (doc_id),
           CASE WHEN body = '' THEN 0 ELSE 1 - chars_left / length(body) END AS lost_share
    FROM docs JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.4 AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM measured
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM docs)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       count(*) OVER (PARTITION BY min(other)) AS component_size, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256,
       2 * max(doc_id) OVER same > min(doc_id) OVER () + max(doc_id) OVER () AS in_history
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_SPANS = r"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words
), repeats AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
