"""DuckDB reference queries for the jobs in ``features``."""

from topicmill.plans.inputs_sql import (
    ABSTRACT_CORPUS,
    ARTICLE_CORPUS,
    ENGLISH,
    RECORDS,
    STOP_LISTS,
    counts,
)

TERM_STATS = f"""
    WITH {ENGLISH}, {ABSTRACT_CORPUS}
    SELECT term, sum(n)::BIGINT AS tf, count(*) AS df FROM abstract_counts GROUP BY term"""

TERM_DF_BOUNDS = f"""
    WITH {STOP_LISTS}, {RECORDS}, {counts("term_counts", "coded", "custom")}
    SELECT term, sum(n)::BIGINT AS tf, count(*) AS df
    FROM term_counts
    GROUP BY term
    HAVING df BETWEEN 2 AND 0.9 * (SELECT count(*) FROM coded)"""

BUILD_VOCABULARY = (
    f"WITH {ENGLISH}, {ABSTRACT_CORPUS} SELECT * FROM abstract_vocabulary"
)

UNLIMITED_VOCABULARY = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS}
    SELECT row_number() OVER falling - 1 AS term_id, term, tf, df,
        sum(tf) OVER falling / sum(tf) OVER () AS coverage
    FROM (SELECT term, sum(n)::BIGINT AS tf, count(*) AS df FROM article_counts GROUP BY term)
    WHERE df <= 0.8 * (SELECT count(*) FROM articles)
    WINDOW falling AS (ORDER BY tf DESC, term)"""

JOURNAL_VOCABULARIES = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS},
    stats AS (SELECT journal, term, sum(n)::BIGINT AS tf, count(*) AS df
        FROM article_counts GROUP BY ALL),
    sizes AS (SELECT journal, count(*) AS n_docs FROM articles GROUP BY ALL)
    SELECT journal,
        (row_number() OVER (PARTITION BY journal ORDER BY tf DESC, term) - 1)::INT AS term_id,
        term, tf, df, n_docs
    FROM stats JOIN sizes USING (journal)
    WHERE df BETWEEN 2 AND 0.9 * n_docs
    QUALIFY term_id < 2000"""

COUNT_VECTORS = (
    f"WITH {ENGLISH}, {ABSTRACT_CORPUS} SELECT doc_id, term_id, n FROM abstract_vectors"
)

ACTIVE_TERM_COUNTS = f"""
    WITH {ENGLISH}, {ABSTRACT_CORPUS}
    SELECT doc_id, count(term_id) AS n_nonzero,
        coalesce(sum(n) FILTER (term_id IS NOT NULL), 0)::BIGINT AS n_tokens,
        coalesce(sum(n) FILTER (term_id IS NULL), 0)::BIGINT AS n_unknown
    FROM texts LEFT JOIN abstract_counts USING (doc_id) LEFT JOIN abstract_vocabulary USING (term)
    GROUP BY doc_id"""

PREPARE_ARTICLE_CORPUS = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS},
    lists AS (
        SELECT journal, file_name, list(term_id ORDER BY term_id) AS term_ids,
            list(n ORDER BY term_id) AS counts
        FROM article_vectors
        GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY journal, file_name) - 1 AS doc_id, journal, file_name,
        coalesce(term_ids, []) AS term_ids, coalesce(counts, []) AS counts,
        (SELECT count(*) FROM article_vocabulary) AS vocab_size
    FROM articles LEFT JOIN lists USING (journal, file_name)"""

CORPUS_SUMMARY = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS}
    SELECT journal, count(DISTINCT (journal, file_name)) AS n_docs,
        count(*) FILTER (term IS NULL) AS n_zero_docs, count(DISTINCT term) AS vocab_size,
        count(term) AS n_nonzero, coalesce(sum(n), 0)::BIGINT AS n_tokens
    FROM articles LEFT JOIN article_vectors USING (journal, file_name)
    GROUP BY ROLLUP (journal)"""
