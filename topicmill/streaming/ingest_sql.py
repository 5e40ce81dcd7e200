"""DuckDB SQL for the final output of the ``ingest`` streams."""

from topicmill.plans.inputs_sql import DELIVERIES

STREAM_ARTICLE_BODIES = f"""
    WITH {DELIVERIES}
    SELECT delivery_id, journal, file_name, modified_at, text AS body
    FROM deliveries JOIN delivered USING (delivery_id)"""

STREAM_CURRENT_ARTICLES = f"""
    WITH {DELIVERIES}
    SELECT journal, file_name, delivery_id, modified_at, content IS NULL AS withdrawn, n_versions,
        text AS body
    FROM winners"""
