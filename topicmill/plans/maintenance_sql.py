"""DuckDB reference queries for the ``maintenance`` jobs."""

from topicmill.plans.inputs_sql import (
    ARTICLE_CORPUS,
    ARTICLES,
    DELIVERIES,
    ENGLISH,
    counts,
    vocabulary,
)

_MERGED = """merged AS (
        SELECT journal, file_name, NULL::BIGINT AS delivery_id, 'kept' AS origin, text
        FROM articles ANTI JOIN winners USING (journal, file_name)
        UNION ALL
        SELECT journal, file_name, delivery_id, if(articles.text IS NULL, 'inserted', 'updated'),
            winners.text
        FROM winners LEFT JOIN articles USING (journal, file_name)
        WHERE winners.text IS NOT NULL)"""

MERGE_DELIVERIES = f"""
    WITH {ARTICLES}, {DELIVERIES}, {_MERGED}
    SELECT journal, file_name, delivery_id, origin, text AS body FROM merged"""

REFRESH_TERM_STATS = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS}, {DELIVERIES}, {_MERGED},
    {counts("merged_counts", "merged")},
    {vocabulary("merged_vocabulary", "merged_counts", "merged")},
    before AS (SELECT term, sum(n)::BIGINT AS tf, count(*) AS df FROM article_counts GROUP BY term),
    after AS (SELECT term, sum(n)::BIGINT AS tf, count(*) AS df FROM merged_counts GROUP BY term)
    SELECT term, coalesce(before.tf, 0) AS old_tf, coalesce(before.df, 0) AS old_df,
        coalesce(after.tf, 0) AS new_tf, coalesce(after.df, 0) AS new_df,
        article_vocabulary.term_id AS old_term_id, merged_vocabulary.term_id AS new_term_id
    FROM before FULL JOIN after USING (term)
    LEFT JOIN article_vocabulary USING (term)
    LEFT JOIN merged_vocabulary USING (term)"""

VOCABULARY_DRIFT = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS}, {DELIVERIES},
    arrived AS (
        SELECT delivery_id, text,
            date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start
        FROM deliveries JOIN delivered USING (delivery_id)),
    {counts("arrived_counts", "arrived")},
    novel AS (
        SELECT week_start, term, count(*) AS df, min(week_start) OVER (PARTITION BY term) AS debut
        FROM arrived_counts ANTI JOIN article_counts USING (term)
        GROUP BY week_start, term),
    novelty AS (
        SELECT week_start, count(*) FILTER (debut = week_start) AS n_new_terms,
            first(term ORDER BY df DESC, term) AS top_new_term
        FROM novel
        GROUP BY week_start),
    weeks AS (
        SELECT week_start, count(DISTINCT delivery_id) AS n_docs,
            coalesce(sum(n), 0)::BIGINT AS n_terms,
            coalesce(sum(n) FILTER (term_id IS NULL), 0)::BIGINT AS n_unknown
        FROM arrived
        LEFT JOIN arrived_counts USING (delivery_id, week_start)
        LEFT JOIN article_vocabulary USING (term)
        GROUP BY week_start)
    SELECT week_start, n_docs, n_terms, n_unknown, n_unknown / nullif(n_terms, 0) AS unknown_share,
        coalesce(n_new_terms, 0) AS n_new_terms, top_new_term
    FROM weeks LEFT JOIN novelty USING (week_start)"""
