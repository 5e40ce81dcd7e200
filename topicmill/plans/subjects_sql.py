"""DuckDB reference queries for the jobs in ``subjects``, with ten iterations unrolled as CTEs."""

from topicmill.plans.inputs_sql import ABSTRACT_CORPUS, ARTICLES, ENGLISH, counts

_ITERATIONS = 10
_CODES = "(SELECT list(DISTINCT code) FROM texts WHERE code IS NOT NULL)"
_K = "(SELECT count(DISTINCT code) FROM texts)"
_V = "(SELECT count(*) FROM abstract_vocabulary)"


def _e_step_cte(step: int) -> str:
    return f"""split_{step} AS MATERIALIZED (
        SELECT doc_id, term, n, topic,
            n * odds / sum(odds) OVER (PARTITION BY doc_id, term) AS portion
        FROM (
            SELECT *, (sum(portion) OVER (PARTITION BY term, topic) + 0.1)
                * (sum(portion) OVER (PARTITION BY doc_id, topic) + 50 / {_K})
                / (sum(portion) OVER (PARTITION BY topic) + 0.1 * {_V}) AS odds
            FROM split_{step - 1}))"""


def _m_step_cte(step: int) -> str:
    return f"""shares_{step} AS MATERIALIZED (
        SELECT * EXCLUDE (share, portion),
            (sum(portion) OVER (PARTITION BY journal, file_name, code) + 50 / {_K})
                / (n_tokens + 50) AS share
        FROM (
            SELECT *, n * share * p
                / sum(share * p) OVER (PARTITION BY journal, file_name, term) AS portion
            FROM shares_{step - 1}))"""


CODE_GUIDED_EM = f"""
    WITH {ENGLISH}, {ABSTRACT_CORPUS},
    split_0 AS (
        SELECT doc_id, term, n, topic, n * coalesce((code = topic)::DOUBLE, 1 / {_K}) AS portion
        FROM (SELECT *, unnest({_CODES}) AS topic FROM abstract_vectors)),
    {", ".join(_e_step_cte(step + 1) for step in range(_ITERATIONS))}
    SELECT topic AS code, term, sum(portion) AS expected_count
    FROM split_{_ITERATIONS}
    GROUP BY ALL"""

ARTICLE_CODE_MIXTURES = f"""
    WITH {ENGLISH}, {ABSTRACT_CORPUS}, {ARTICLES}, {counts("article_counts", "articles")},
    probabilities AS (
        SELECT term, code, (coalesce(sum(n), 0) + 0.1::DOUBLE)
            / (coalesce(sum(sum(n)) OVER (PARTITION BY code), 0) + 0.1::DOUBLE * {_V}) AS p
        FROM (SELECT term, unnest({_CODES}) AS code FROM abstract_vocabulary)
        LEFT JOIN abstract_vectors USING (term, code)
        GROUP BY term, code),
    shares_0 AS (
        SELECT *, sum(n) OVER (PARTITION BY journal, file_name, code) AS n_tokens, 1 / {_K} AS share
        FROM article_counts JOIN probabilities USING (term)),
    {", ".join(_m_step_cte(step + 1) for step in range(_ITERATIONS))}
    SELECT journal, file_name, code, coalesce(max(n_tokens), 0)::BIGINT AS n_tokens,
        coalesce(max(share), 1 / {_K}) AS share
    FROM (SELECT journal, file_name, unnest({_CODES}) AS code FROM articles)
    LEFT JOIN shares_{_ITERATIONS} USING (journal, file_name, code)
    GROUP BY journal, file_name, code"""
