"""DuckDB SQL equivalents of the queries in ``serving``."""

from riskloom.functions.features import SKEWED_FEATURES
from riskloom.operators.scoring import DEFAULT_PROFILE
from riskloom.plans.accounts_sql import features_sql, format_sql_list, unpivot_sql
from riskloom.plans.evaluation_sql import saved_model_output_ctes
from riskloom.plans.sheets_sql import parse_number_sql
from riskloom.schema import (
    COLUMN_CODES,
    DEMOGRAPHIC_COLUMNS,
    FEATURES,
    FIELD_TYPES,
    INPUTS,
)

_SERVED_MODEL = "(FROM saved_models WHERE model_key = 'leafwise_boosting_44')"
_RISK_BANDS = "(VALUES ('Low'), ('Medium'), ('High'))"
_APPLICATIONS = "(SELECT DISTINCT application_id AS row_key, * FROM applications)"
_ACCOUNTS = "(SELECT id AS row_key, * FROM card_accounts)"


def _fill_defaults_sql(source: str) -> str:
    defaults = DEFAULT_PROFILE | {"threshold": 0.5}
    replacements = ", ".join(
        f"coalesce({name}, {default}) AS {name}" for name, default in defaults.items()
    )
    n_filled = f"({len(INPUTS)} - list_count([{format_sql_list(INPUTS)}]))::INT"
    return f"(SELECT * REPLACE ({replacements}), {n_filled} AS n_filled FROM {source})"


def decisions_sql(source: str = _APPLICATIONS, serving: bool = True) -> str:
    """Build a subquery that fills defaults and adds decision columns to a source keyed by ``row_key``."""
    return f"""(
        WITH RECURSIVE filled AS MATERIALIZED (FROM {_fill_defaults_sql(source)}),
        {saved_model_output_ctes(features_sql("(FROM filled WHERE threshold BETWEEN 0.1 AND 0.9)", serving), _SERVED_MODEL)}
        SELECT filled.*, total, probability, printf('%.2f%%', 100 * probability) AS probability_text,
            CASE WHEN probability >= threshold THEN 'High' WHEN probability >= threshold / 2 THEN 'Medium'
                WHEN probability IS NOT NULL THEN 'Low' END AS risk_band,
            CASE WHEN probability IS NULL THEN NULL WHEN threshold < 0.4 THEN 'Conservative'
                WHEN threshold > 0.6 THEN 'Aggressive' END AS policy,
            CASE WHEN probability IS NULL THEN 'bad_threshold' END AS error
        FROM filled LEFT JOIN outputs USING (row_key)
    )"""


def _validate_messages_sql() -> str:
    json_keys = {name: COLUMN_CODES[name] for name in INPUTS} | {
        "threshold": "threshold"
    }
    types = {"threshold": "double"} | {name: FIELD_TYPES[name] for name in INPUTS}
    type_checks = {"double": "{0} IS NOT NULL", "int": "{0} = TRY_CAST({0} AS INT)"}
    text_columns = ", ".join(
        f"form ->> '{key}' AS {name}_text" for name, key in json_keys.items()
    )
    invalid_field_cases = " ".join(
        f"WHEN {name}_text IS NOT NULL AND ({type_checks[types[name]].format(name)}) IS NOT TRUE THEN '{key}'"
        for name, key in json_keys.items()
    )
    return f"""
        WITH forms AS (
            SELECT DISTINCT message_id, received_at,
                CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS form
            FROM form_messages
        ), numbers AS (
            SELECT *, {", ".join(f"{parse_number_sql(name + '_text')} AS {name}" for name in json_keys)}
            FROM (SELECT *, {text_columns} FROM forms)
        ), checked AS (
            SELECT *, CASE {invalid_field_cases} END AS fault,
                CASE WHEN form IS NULL THEN 'bad_payload' WHEN fault IS NOT NULL THEN 'bad_value'
                    WHEN threshold NOT BETWEEN 0.1 AND 0.9 THEN 'bad_threshold' END AS error
            FROM numbers
        )
        SELECT message_id, received_at, error, IF(error = 'bad_threshold', 'threshold', fault) AS bad_field,
            {", ".join(f"IF(error IS NULL, {name}, NULL)::{data_type} AS {name}" for name, data_type in types.items())}
        FROM checked"""


_APPLICATION_FEATURES = features_sql(_fill_defaults_sql(_APPLICATIONS), serving=True)

TIMESTAMPED_MESSAGES = _validate_messages_sql()

VALIDATED_MESSAGES = f"SELECT * EXCLUDE (received_at) FROM ({TIMESTAMPED_MESSAGES})"

FILLED_APPLICATIONS = f"SELECT application_id, threshold, {format_sql_list(INPUTS)}, n_filled FROM {_fill_defaults_sql(_APPLICATIONS)}"

DEFAULT_PROFILE_DRIFT = f"""
    SELECT column_name, (MAP {DEFAULT_PROFILE})[column_name]::DOUBLE AS form_default, median(value) AS median,
        (median(value) - form_default) / nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) AS drift
    FROM {unpivot_sql("card_accounts", INPUTS)} GROUP BY column_name"""

SERVING_FEATURES = f"""
    SELECT application_id, {format_sql_list(FEATURES)},
        1 - ever_severe_delq AS ever_severe_delq_0, ever_severe_delq AS ever_severe_delq_1
    FROM {_APPLICATION_FEATURES}"""

ALIGNED_INPUTS = f"""
    WITH RECURSIVE {saved_model_output_ctes(_APPLICATION_FEATURES, _SERVED_MODEL)}
    SELECT row_key AS application_id, vector AS inputs FROM inputs"""

FEATURE_REPORT = f"""
    SELECT application_id, code, display_name, value AS calculated_value
    FROM {unpivot_sql(_APPLICATION_FEATURES, FEATURES, "application_id")} JOIN feature_dictionary ON column_name = feature_name"""

DECISIONS = f"""
    SELECT application_id, customer_id, threshold, probability, probability_text, risk_band, policy, error
    FROM {decisions_sql()}"""

TRAINING_SERVING_SKEW = f"""
    SELECT column_name AS feature_name, count(t.value - s.value) AS n,
        count(*) FILTER (abs(t.value - s.value) > 1e-9) AS n_differing,
        avg(t.value) AS training_mean, avg(s.value) FILTER (t.value IS NOT NULL) AS serving_mean,
        avg(abs(t.value - s.value)) AS mean_abs_diff, max(abs(t.value - s.value)) AS max_abs_diff
    FROM {unpivot_sql(features_sql(_fill_defaults_sql(_APPLICATIONS)), SKEWED_FEATURES, "application_id")} t
    JOIN {unpivot_sql(_APPLICATION_FEATURES, SKEWED_FEATURES, "application_id")} s USING (application_id, column_name)
    GROUP BY column_name"""

BAND_SHIFT = f"""
    SELECT serving_band, training_band, count(shift) AS n, avg(shift) AS mean_abs_shift
    FROM (FROM {_RISK_BANDS} a(serving_band), {_RISK_BANDS} b(training_band))
    LEFT JOIN (
        SELECT s.risk_band AS serving_band, t.risk_band AS training_band, abs(s.probability - t.probability) AS shift
        FROM {decisions_sql()} s JOIN {decisions_sql(serving=False)} t USING (application_id)
    ) USING (serving_band, training_band) GROUP BY ALL"""

BAND_OUTCOMES = f"""
    SELECT risk_band, count(application_id) AS n_applications, avg(probability) AS mean_probability,
        count(id) AS n_matched, count(DISTINCT id) AS n_customers,
        count(DISTINCT id) FILTER (label = 1) AS n_defaulters,
        n_defaulters / nullif(n_customers, 0) AS default_rate
    FROM {_RISK_BANDS} bands(risk_band) LEFT JOIN {decisions_sql()} USING (risk_band)
    LEFT JOIN (SELECT id, label FROM card_accounts) ON customer_id = id GROUP BY risk_band"""


def _unpivot_inputs_and_score_sql(source: str, month_expr: str) -> str:
    """Build a subquery that scores a source keyed by ``row_key`` and unpivots its inputs and score to long format."""
    scorable = (
        f"(SELECT row_key, 0.5 AS threshold, {format_sql_list(INPUTS)} FROM {source})"
    )
    scored = f"""(
        SELECT s.*, {month_expr} AS month_start, round(total, 9) AS score
        FROM {source} s JOIN {decisions_sql(scorable)} USING (row_key)
    )"""
    return unpivot_sql(scored, (*INPUTS, "score"), "month_start")


MONTHLY_STABILITY = f"""
    WITH baseline AS MATERIALIZED (FROM {_unpivot_inputs_and_score_sql(_ACCOUNTS, "NULL::DATE")}),
    observed AS MATERIALIZED (FROM {_unpivot_inputs_and_score_sql(_APPLICATIONS, "date_trunc('month', received_at)::DATE")}),
    deciles AS (
        SELECT column_name, list_distinct([sorted[ceil(k * len(sorted) / 10)::INT] FOR k IN range(1, 10)]) AS edges
        FROM (
            SELECT column_name, list(value ORDER BY value) FILTER (value NOTNULL) AS sorted FROM baseline GROUP BY ALL
        )
    ), counts AS (
        SELECT month_start, column_name, IF(value IS NULL, -1, len([e FOR e IN edges IF e < value])) AS bin,
            count(*) AS k
        FROM (FROM baseline UNION ALL FROM observed) JOIN deciles USING (column_name) GROUP BY ALL
    ), shares AS (
        SELECT bins.*, coalesce(a.k, 0) AS seen,
            (seen + 0.5) / sum(seen + 0.5) OVER variable AS now,
            (coalesce(b.k, 0) + 0.5) / sum(coalesce(b.k, 0) + 0.5) OVER variable AS before
        FROM (
            SELECT month_start, column_name, unnest(range(-1, len(edges) + 1)) AS bin
            FROM deciles, (SELECT DISTINCT month_start FROM observed)
        ) bins
        LEFT JOIN counts a USING (month_start, column_name, bin)
        LEFT JOIN (SELECT * EXCLUDE (month_start) FROM counts WHERE month_start IS NULL) b USING (column_name, bin)
        WINDOW variable AS (PARTITION BY month_start, column_name)
    )
    SELECT month_start, column_name AS variable, sum(seen)::BIGINT AS n, max(seen) FILTER (bin = -1) AS n_missing,
        count(*)::INT AS n_bins, sum((now - before) * ln(now / before)) AS psi
    FROM shares GROUP BY ALL"""

SEGMENT_RISK = f"""
    WITH RECURSIVE {saved_model_output_ctes(features_sql(_ACCOUNTS), _SERVED_MODEL)},
    members AS (
        SELECT unnest({["all", *DEMOGRAPHIC_COLUMNS]}) AS field,
            unnest(['all', {format_sql_list(DEMOGRAPHIC_COLUMNS, "coalesce({0}::VARCHAR, 'missing')")}]) AS segment,
            label, probability, probability >= 0.5 AS is_high, bill_amt1
        FROM outputs JOIN card_accounts ON id = row_key
    ), ranked AS (
        SELECT *, rank() OVER ascending + (count(*) OVER (PARTITION BY field, segment, probability) - 1) / 2 AS midrank
        FROM members WINDOW ascending AS (PARTITION BY field, segment ORDER BY probability)
    )
    SELECT field, segment, count(*) AS n, sum(label)::BIGINT AS n_defaults, count(*) FILTER (is_high) AS n_high,
        count(*) FILTER (probability >= 0.25) - n_high AS n_medium, n - n_high - n_medium AS n_low,
        avg(probability) AS mean_probability, sum(IF(is_high AND bill_amt1 > 0, bill_amt1, 0)) AS high_exposure,
        avg(is_high::INT) FILTER (label = 1) AS recall, avg(is_high::INT) FILTER (label = 0) AS false_alarm_rate,
        (avg(midrank) FILTER (label = 1) - (n_defaults + 1) / 2) / nullif(n - n_defaults, 0) AS roc_auc
    FROM ranked GROUP BY field, segment"""
