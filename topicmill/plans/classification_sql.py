"""DuckDB reference queries for the naive Bayes jobs in ``classification``."""

from topicmill.plans.inputs_sql import (
    ABSTRACTS,
    ARTICLES,
    RECORDS,
    STOP_LISTS,
    counts,
    vocabulary,
)


def build_naive_bayes_query(train_sql: str, test_sql: str, keys: str) -> str:
    """Build a query that trains on ``train_sql`` and scores ``test_sql`` rows, keyed by ``keys``."""
    return f"""(
        WITH training AS ({train_sql}), others AS ({test_sql}),
        {counts("training_counts", "training", "custom")},
        {counts("other_counts", f"(SELECT {keys}, text FROM others)", "custom")},
        {vocabulary("terms", "training_counts", "training", 2000, 2, 0.9)},
        priors AS (
            SELECT code, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS prior
            FROM training GROUP BY code),
        weights AS (
            SELECT term, code, ln((coalesce(sum(n), 0) + 1)
                / sum(coalesce(sum(n), 0) + 1) OVER (PARTITION BY code)) AS weight
            FROM (SELECT term, unnest((SELECT list(code) FROM priors)) AS code FROM terms)
            LEFT JOIN training_counts USING (term, code)
            GROUP BY term, code),
        scores AS (
            SELECT {keys}, code, prior + coalesce(sum(n * weight), 0) AS score,
                score - max(score) OVER (PARTITION BY {keys}) AS gap,
                coalesce(sum(n), 0)::BIGINT AS n_known
            FROM (SELECT {keys}, unnest((SELECT list(code) FROM priors)) AS code FROM others)
            JOIN priors USING (code)
            LEFT JOIN (FROM other_counts JOIN weights USING (term)) USING ({keys}, code)
            GROUP BY {keys}, code, prior)
        SELECT {keys}, min(code) FILTER (gap >= -1e-9) AS predicted,
            exp(arg_min(gap, code) FILTER (gap >= -1e-9)) / sum(exp(gap)) AS probability, n_known,
            (SELECT count(*) FROM training) AS n_train, (SELECT count(*) FROM terms) AS vocab_size
        FROM scores
        GROUP BY {keys}, n_known)"""


def _build_holdout_query(table: str, split_col: str, keys: str) -> str:
    is_train = f"code IS NOT NULL AND {split_col} % 5 <> 0"
    train_sql, test_sql = (
        f"FROM {table} WHERE {negation} ({is_train})" for negation in ("", "NOT")
    )
    return f"{build_naive_bayes_query(train_sql, test_sql, keys)} JOIN {table} USING ({keys})"


def _build_fold_query(fold: int) -> str:
    train_sql, test_sql = (f"FROM folded WHERE fold {op} {fold}" for op in ("<>", "="))
    return build_naive_bayes_query(train_sql, test_sql, "doc_id")


CODED_TRAINING = "FROM coded WHERE code IS NOT NULL"

CLASSIFY_CODED_FILES = f"""
    WITH {STOP_LISTS}, {RECORDS}
    SELECT file_name, line_no, code, predicted, n_train, vocab_size
    FROM {_build_holdout_query("coded", "line_no", "file_name, line_no")}"""

NAIVE_BAYES_CODES = f"""
    WITH {STOP_LISTS}, {ABSTRACTS}
    SELECT doc_id, code, predicted, probability FROM {_build_holdout_query("texts", "doc_id", "doc_id")}"""

CODE_PRECISION_RECALL = f"""
    WITH checked AS (FROM ({NAIVE_BAYES_CODES}) WHERE code IS NOT NULL),
    counted AS (
        SELECT label, count(*) FILTER (code = label) AS n_true,
            count(*) FILTER (predicted = label) AS n_predicted,
            count(*) FILTER (code = predicted) AS n_correct
        FROM (SELECT *, unnest(list_distinct([code, predicted])) AS label FROM checked)
        GROUP BY label)
    SELECT label AS code, n_true, n_predicted, n_correct,
        n_correct / nullif(n_predicted, 0) AS code_precision,
        n_correct / nullif(n_true, 0) AS code_recall,
        2 * n_correct / (n_true + n_predicted) AS f1,
        sum(n_correct) OVER () / sum(n_true) OVER () AS accuracy
    FROM counted"""

CROSS_VALIDATE_CODES = f"""
    WITH {STOP_LISTS}, {ABSTRACTS},
    folded AS (SELECT *, ((doc_id % 5 + 5) % 5)::INT AS fold FROM texts WHERE code IS NOT NULL)
    SELECT fold, code, predicted, count(*) AS n
    FROM ({" UNION ALL ".join(_build_fold_query(fold) for fold in range(5))}) JOIN folded USING (doc_id)
    GROUP BY ALL"""

LABEL_ARTICLES = f"""
    WITH {STOP_LISTS}, {RECORDS}, {ARTICLES}
    SELECT journal, file_name, predicted, probability, n_known
    FROM {build_naive_bayes_query(CODED_TRAINING, "FROM articles", "journal, file_name")}"""
