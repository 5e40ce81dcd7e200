"""DuckDB reference query for the validation job in ``runs``."""

from topicmill.plans.inputs_sql import ARTICLES, RECORDS, STOP_LISTS, counts

REQUESTED_RUN_CHECKS = f"""
    WITH {STOP_LISTS}, {ARTICLES}, {RECORDS},
    routed AS (
        SELECT 'articles' AS route, journal, file_name, NULL AS line_no, text FROM articles
        UNION ALL
        SELECT 'coded', NULL, file_name, line_no, text FROM coded),
    {counts("term_counts", "routed")},
    stats AS (SELECT route, term, sum(n) AS tf, count(*) AS df FROM term_counts GROUP BY ALL),
    filled AS (
        SELECT * REPLACE (
            coalesce(route, 'articles') AS route,
            lower(coalesce(algorithm, 'em')) AS algorithm,
            coalesce(k, 20) AS k,
            coalesce(max_iterations, 10) AS max_iterations,
            coalesce(doc_concentration, -1) AS doc_concentration,
            coalesce(topic_concentration, -1) AS topic_concentration,
            coalesce(vocab_size, 10000) AS vocab_size,
            coalesce(min_df, 5) AS min_df,
            coalesce(max_df, 0.8) AS max_df,
            coalesce(checkpoint_interval, 10) AS checkpoint_interval)
        FROM run_settings),
    valid AS (
        SELECT *, (SELECT count(*) FROM routed WHERE route = filled.route) AS n_docs
        FROM filled
        WHERE route IN ('articles', 'coded') AND algorithm IN ('em', 'online')
            AND k >= 2 AND max_iterations >= 0 AND min_df >= 0 AND max_df >= 0
            AND (vocab_size > 0 OR vocab_size = -1)
            AND (checkpoint_interval > 0 OR checkpoint_interval = -1)
            AND (doc_concentration = -1 OR doc_concentration > if(algorithm = 'em', 1, 0))
            AND (topic_concentration = -1 OR topic_concentration > if(algorithm = 'em', 1, 0))
            AND isfinite(doc_concentration) AND isfinite(topic_concentration) AND isfinite(max_df)
            AND (stopword_file IS NULL OR stopword_file IN (SELECT file_name FROM stopword_lines))),
    kept AS (
        SELECT run_id, df
        FROM valid JOIN stats USING (route)
        ANTI JOIN extra ON extra.file_name = stopword_file AND extra.word = term
        WHERE df BETWEEN min_df AND if(max_df < 1, max_df * n_docs, max_df)
        QUALIFY vocab_size = -1
            OR row_number() OVER (PARTITION BY run_id ORDER BY tf DESC, term) <= vocab_size)
    SELECT run_id, if(count(df) > 0, 'ok', 'empty') AS status, n_docs, count(df) AS n_terms,
        coalesce(sum(df), 0)::BIGINT AS n_nonzero
    FROM valid LEFT JOIN kept USING (run_id)
    GROUP BY run_id, n_docs
    UNION ALL
    SELECT run_id, 'invalid', NULL, NULL, NULL FROM run_settings ANTI JOIN valid USING (run_id)"""
