"""DuckDB SQL equivalents of the output tables produced by the jobs in ``streams``."""

from riskloom.plans.accounts_sql import features_sql, format_sql_list
from riskloom.plans.evaluation_sql import CONFUSION_COLUMNS, LOGGED_SCORES
from riskloom.plans.serving_sql import TIMESTAMPED_MESSAGES, decisions_sql
from riskloom.plans.sheets_sql import typed_customers_sql
from riskloom.schema import FEATURES, FIELDS

MESSAGE_DECISIONS = f"""
    WITH messages AS MATERIALIZED ({TIMESTAMPED_MESSAGES})
    SELECT message_id, m.received_at, d.threshold, probability, probability_text, risk_band, policy, m.error
    FROM messages m
    LEFT JOIN {decisions_sql("(SELECT message_id AS row_key, * EXCLUDE (error) FROM messages WHERE error IS NULL)")} d
    USING (message_id)"""

CURRENT_FEATURE_TABLE = f"""
    SELECT id, {format_sql_list(FIELDS)}, label, {format_sql_list(FEATURES)}, delivered_at, file_name, line_no
    FROM {features_sql(typed_customers_sql("sheet_rows", "delivered_at, file_name, line_no,"))} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1"""

LATEST_DECISIONS = f"""
    SELECT customer_id, application_id, coalesce(submitted_at, received_at) AS event_time, probability, risk_band,
        count(*) OVER customer AS n_applications, count(*) FILTER (risk_band = 'High') OVER customer AS n_high
    FROM {decisions_sql()} WHERE error IS NULL AND customer_id IS NOT NULL WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (customer ORDER BY event_time DESC, application_id DESC) = 1"""

DAILY_RISK_BANDS = f"""
    SELECT coalesce(submitted_at, received_at)::DATE AS event_day, coalesce(risk_band, 'Rejected') AS risk_band,
        count(*) AS n, avg(probability) AS mean_probability
    FROM {decisions_sql()} GROUP BY ALL"""

RUNNING_METRICS = f"SELECT feature_set, model, {CONFUSION_COLUMNS} FROM {LOGGED_SCORES} GROUP BY feature_set, model"
