"""DuckDB SQL equivalents of the ``associations`` jobs."""

from topicmill.plans.inputs_sql import (
    ABSTRACT_CORPUS,
    ARTICLE_CORPUS,
    ARTICLES,
    ENGLISH,
    tokenize_sql,
)

ARTICLE_KEYWORDS = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS}
    SELECT journal, file_name,
        row_number() OVER (
            PARTITION BY journal, file_name ORDER BY round(score, 9) DESC, term)::INT AS rank,
        term, n, score
    FROM (
        SELECT *, n * ln(((SELECT count(*) FROM articles) + 1) / (df + 1)) AS score
        FROM article_vectors)
    QUALIFY rank <= 10"""

TERM_COOCCURRENCE = f"""
    WITH {ENGLISH}, {ABSTRACT_CORPUS},
    pairs AS (
        SELECT a.term, b.term AS partner, count(*) AS n_both,
            (SELECT count(*) FROM texts) * count(*) / (a.df * b.df) AS lift
        FROM abstract_vectors AS a JOIN abstract_vectors AS b USING (doc_id)
        WHERE a.term <> b.term
        GROUP BY a.term, b.term, a.df, b.df
        HAVING n_both >= 5)
    SELECT term, row_number() OVER (PARTITION BY term ORDER BY lift DESC, partner)::INT AS rank,
        partner, n_both, lift
    FROM pairs
    QUALIFY rank <= 10"""

PHRASE_CANDIDATES = f"""
    WITH {ENGLISH}, {ARTICLES},
    placed AS (
        SELECT journal, file_name, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS term
        FROM (SELECT *, {tokenize_sql("text")} AS tokens FROM articles)),
    kept AS (SELECT * FROM placed WHERE term NOT IN (SELECT word FROM english)),
    counted AS (SELECT *, count(*) OVER (PARTITION BY term) AS tf FROM kept)
    SELECT a.term AS first_term, b.term AS second_term, count(*) AS n,
        count(DISTINCT (a.journal, a.file_name)) AS df,
        count(*) * (SELECT count(*) FROM kept) / (a.tf * b.tf) AS lift
    FROM counted AS a JOIN counted AS b
        ON a.journal = b.journal AND a.file_name = b.file_name AND a.place + 1 = b.place
    GROUP BY a.term, b.term, a.tf, b.tf
    HAVING df >= 5"""

TERM_TRENDS = f"""
    WITH {ENGLISH}, {ABSTRACT_CORPUS},
    years AS (SELECT year(published)::INT AS pub_year, count(*) AS n_docs FROM texts GROUP BY ALL),
    uses AS (
        SELECT term, year(published)::INT AS pub_year, count(*) AS df
        FROM abstract_vectors GROUP BY ALL)
    SELECT uses.term, uses.pub_year, uses.df, years.n_docs, uses.df / years.n_docs AS share,
        coalesce(last_use.df, 0) / last_year.n_docs AS previous_share
    FROM uses
    JOIN years ON years.pub_year = uses.pub_year
    LEFT JOIN years AS last_year ON last_year.pub_year = uses.pub_year - 1
    LEFT JOIN uses AS last_use
        ON last_use.term = uses.term AND last_use.pub_year = uses.pub_year - 1"""

CODE_MARKER_TERMS = f"""
    WITH {ENGLISH}, {ABSTRACT_CORPUS},
    sizes AS (SELECT code, count(*) AS size FROM texts GROUP BY code),
    cells AS (
        SELECT code, term, count(*) AS a, sum(count(*)) OVER (PARTITION BY term) - a AS b,
            size - a AS c, (SELECT count(code) FROM texts) - a - b - c AS d
        FROM abstract_vectors JOIN sizes USING (code)
        GROUP BY code, term, size),
    scored AS (
        SELECT *, (a + b + c + d) * (a * d - b * c) * (a * d - b * c)
            / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
        FROM cells
        WHERE a * d > b * c)
    SELECT code, row_number() OVER (PARTITION BY code ORDER BY chi_square DESC, term)::INT AS rank,
        term, a AS df_in_code, b::BIGINT AS df_elsewhere, chi_square
    FROM scored
    QUALIFY rank <= 20"""
