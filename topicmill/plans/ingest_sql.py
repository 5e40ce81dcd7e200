"""DuckDB reference queries for the ``ingest`` jobs."""

from topicmill.plans.inputs_sql import ARTICLES, DELIVERIES, RECORDS, words

_SECTIONS = f"""{ARTICLES},
    pieces AS (
        SELECT journal, file_name, unnest(string_split(content, '====')) AS text,
            (generate_subscripts(string_split(content, '===='), 1) - 1)::INT AS section_no
        FROM files),
    sections AS (
        SELECT journal, file_name, section_no, {words("text")}[1] AS heading,
            len({words("text")}) AS n_words, text
        FROM pieces)"""

SCAN_DELIVERED_LINES = f"WITH {DELIVERIES} SELECT * FROM delivered_lines"

ASSEMBLE_ARTICLES = f"WITH {ARTICLES} SELECT * FROM files"

ARTICLE_BODIES = (
    f"WITH {ARTICLES} SELECT journal, file_name, text AS body FROM articles"
)

ARTICLE_SECTIONS = f"WITH {_SECTIONS} SELECT * FROM sections"

CODED_RECORDS = f"WITH {RECORDS} SELECT * FROM records"

LOAD_CORPUS = f"""
    WITH {ARTICLES}, {RECORDS}
    SELECT 'articles' AS route, row_number() OVER (ORDER BY journal, file_name) - 1 AS doc_id,
        journal, file_name, NULL::INT AS line_no, NULL::VARCHAR AS code, text
    FROM articles
    UNION ALL
    SELECT 'coded', row_number() OVER (ORDER BY file_name, line_no) - 1,
        NULL, file_name, line_no, code, text
    FROM coded"""

ARTICLE_LAYOUT_AUDIT = f"""
    WITH {_SECTIONS},
    verdicts AS (
        SELECT journal, file_name, CASE
            WHEN max(section_no) < 2 THEN 'no_body'
            WHEN bool_or(section_no = 2 AND heading IS DISTINCT FROM 'Body') THEN 'wrong_section'
            WHEN bool_or(section_no = 3 AND heading IS DISTINCT FROM 'Refs') THEN 'cut_short'
            WHEN bool_or(section_no = 2 AND n_words = 1) THEN 'empty_body'
            ELSE 'ok' END AS status
        FROM sections
        GROUP BY journal, file_name),
    repeats AS (
        SELECT journal, file_name, count(*) - count(DISTINCT line_no) AS n
        FROM article_lines
        GROUP BY ALL)
    SELECT journal, status, count(*) AS n_files, sum(n)::BIGINT AS n_repeated_rows
    FROM verdicts JOIN repeats USING (journal, file_name)
    GROUP BY ALL"""

CODED_FILE_AUDIT = f"""
    WITH {RECORDS},
    sizes AS (SELECT file_name, count(DISTINCT line_no) AS n_lines FROM coded_lines GROUP BY ALL)
    SELECT file_name, n_lines, coalesce(width, 0) AS header_fields,
        coalesce(width, 0) = 2 AS accepted,
        count(line_no) AS n_records,
        count(line_no) - count(code) AS n_no_code,
        count(line_no) - count(text) AS n_no_text,
        count(*) FILTER (was_cut) AS n_cut
    FROM sizes LEFT JOIN headers USING (file_name) LEFT JOIN records USING (file_name)
    GROUP BY file_name, n_lines, width"""
