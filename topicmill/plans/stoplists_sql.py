"""DuckDB reference queries for the jobs in ``stoplists``."""

from topicmill.plans.inputs_sql import ARTICLES, STOP_LISTS, counts

STOPWORD_FILES = (
    f"WITH {STOP_LISTS} SELECT file_name, word, count(*) AS n FROM listed GROUP BY ALL"
)

MERGED_STOPWORDS = f"""
    WITH {STOP_LISTS}
    SELECT word, word IN (SELECT word FROM english) AS in_english, count(file_name) AS n_files
    FROM custom LEFT JOIN extra USING (word)
    GROUP BY word"""

STOPWORD_IMPACT = f"""
    WITH {STOP_LISTS}, {ARTICLES},
    no_words AS (SELECT word FROM english WHERE false),
    {counts("token_counts", "articles", "no_words")}
    SELECT extra.file_name, word, coalesce(sum(n), 0)::BIGINT AS tf, count(n) AS df,
        CASE WHEN word IN (SELECT word FROM english) THEN 'redundant'
            WHEN count(n) = 0 THEN 'unused'
            ELSE 'removes' END AS effect
    FROM extra LEFT JOIN token_counts ON word = term
    GROUP BY extra.file_name, word"""

STOPWORD_CANDIDATES = f"""
    WITH {STOP_LISTS}, {ARTICLES}, {counts("term_counts", "articles", "custom")}
    SELECT term, sum(n)::BIGINT AS tf, count(*) AS df, count(DISTINCT journal) AS n_journals,
        count(*) / (SELECT count(*) FROM articles) AS doc_share
    FROM term_counts
    GROUP BY term
    HAVING 10 * df >= (SELECT count(*) FROM articles)
        AND 2 * n_journals >= (SELECT count(DISTINCT journal) FROM articles)"""
