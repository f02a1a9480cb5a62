-- The counts behind the quality verdicts, and which texts are too short or mostly repetition.
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^ \t-\r]+') AS words,
        list_filter(split(whole, chr(10)), lambda line: regexp_matches(line, '[^ \t-\r]')) AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
),
phrases AS (
    SELECT doc_id, place, [word, lead(word) OVER later, lead(word, 2) OVER later] AS phrase
    FROM placed
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS repeated
    FROM repeats, range(3) AS shifts(shift)
    GROUP BY ALL
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[ \t-\r]+', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
