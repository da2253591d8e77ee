"""DuckDB reference queries for the text job outputs that can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered),
widespread AS (
    SELECT content, true AS goes FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT doc_id, count(goes) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN widespread USING (content) GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# The columns of quality_verdicts that do not depend on the learned rules.
TEXT_STATISTICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
),
twins AS (SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM twins) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
