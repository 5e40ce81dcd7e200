"""DuckDB reference queries for the jobs in ``tokens``."""

from topicmill.plans.inputs_sql import (
    ABSTRACTS,
    ARTICLE_CORPUS,
    ENGLISH,
    STOP_LISTS,
    clean_text_sql,
    tokenize_sql,
    words,
)

CLEAN_TEXT = (
    f"WITH {ABSTRACTS} SELECT doc_id, {clean_text_sql('text')} AS cleaned FROM texts"
)

TOKENIZE_TEXT = (
    f"WITH {ABSTRACTS} SELECT doc_id, {tokenize_sql('text')} AS tokens FROM texts"
)

REMOVE_STOPWORDS = f"""
    WITH {STOP_LISTS}, {ABSTRACTS}
    SELECT doc_id,
        list_filter(tokens, lambda token: NOT list_contains(english_words, token)) AS terms,
        list_filter(tokens, lambda token: NOT list_contains(custom_words, token)) AS custom_terms
    FROM (
        SELECT doc_id, {tokenize_sql("text")} AS tokens,
            (SELECT list(word) FROM english) AS english_words,
            (SELECT list(word) FROM custom) AS custom_words
        FROM texts)"""

TOKEN_FUNNEL = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS}
    SELECT journal, count(*) AS n_docs,
        sum(len({words("text")}))::BIGINT AS n_words,
        sum(len({tokenize_sql("text")}))::BIGINT AS n_tokens,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM article_counts WHERE journal = a.journal)
            AS n_terms,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM article_vectors WHERE journal = a.journal)
            AS n_kept
    FROM articles AS a
    GROUP BY journal"""
