"""DuckDB equivalents of the corpus queries, covering the columns that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
                 if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
          FROM pages)"""

QUALITY_COUNTS = rf"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS repeated
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered
              FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM parts LEFT JOIN repeats USING (doc_id)"""
