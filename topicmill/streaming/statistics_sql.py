"""DuckDB SQL for the final output of the ``statistics`` streams."""

from topicmill.plans.inputs_sql import DELIVERIES, ENGLISH, counts

_TERM_COUNTS = f"{ENGLISH}, {DELIVERIES}, {counts('term_counts', 'delivered')}"

STREAM_TERM_STATS = f"""
    WITH {_TERM_COUNTS}
    SELECT term, sum(n)::BIGINT AS tf, count(*) AS df, min(modified_at) AS first_seen,
        max(modified_at) AS last_seen
    FROM term_counts JOIN deliveries USING (delivery_id)
    GROUP BY term"""

STREAM_DAILY_INTAKE = f"""
    WITH {_TERM_COUNTS},
    lengths AS (SELECT delivery_id, sum(n) AS length FROM term_counts GROUP BY delivery_id)
    SELECT journal, make_timestamp(epoch_us(modified_at))::DATE AS modified_on,
        count(*) AS n_deliveries, count(*) - count(content) AS n_withdrawn,
        count(text) AS n_with_body,
        count(*) FILTER (received_at > modified_at + INTERVAL 24 HOURS) AS n_late,
        coalesce(sum(length), 0)::BIGINT AS n_terms
    FROM deliveries LEFT JOIN delivered USING (delivery_id) LEFT JOIN lengths USING (delivery_id)
    GROUP BY ALL"""
