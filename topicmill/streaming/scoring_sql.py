"""DuckDB SQL for the final output of the ``scoring`` streams that have exact results."""

from topicmill.plans.classification_sql import CODED_TRAINING, build_naive_bayes_query
from topicmill.plans.inputs_sql import (
    ARTICLE_CORPUS,
    DELIVERIES,
    ENGLISH,
    RECORDS,
    STOP_LISTS,
    counts,
)

STREAM_COUNT_VECTORS = f"""
    WITH {ENGLISH}, {ARTICLE_CORPUS}, {DELIVERIES}, {counts("term_counts", "delivered")}
    SELECT delivery_id,
        coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
        coalesce(list(n ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS counts,
        coalesce(sum(n) FILTER (term_id IS NULL), 0)::BIGINT AS n_unknown
    FROM delivered
    LEFT JOIN term_counts USING (delivery_id)
    LEFT JOIN article_vocabulary USING (term)
    GROUP BY delivery_id"""

STREAM_CODE_LABELS = f"""
    WITH {STOP_LISTS}, {RECORDS}, {DELIVERIES}
    SELECT delivery_id, predicted, probability, n_known
    FROM {build_naive_bayes_query(CODED_TRAINING, "FROM delivered", "delivery_id")}"""
