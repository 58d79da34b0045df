"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from riskloom.operators.metrics import METRICS
from riskloom.plans.accounts_sql import features_sql, format_sql_list
from riskloom.plans.preparation_sql import SPLIT_AND_FOLDS
from riskloom.schema import FEATURE_SETS

# SELECT list of confusion matrix counts and derived metrics. Requires the label and prediction columns.
CONFUSION_COLUMNS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

LOGGED_SCORES = "(SELECT DISTINCT * FROM holdout_scores)"


def saved_model_output_ctes(
    feature_source: str, model_source: str = "saved_models"
) -> str:
    """Build recursive CTEs that compute input vectors and each model's outputs for rows keyed by ``row_key``."""
    feature_names = list(FEATURE_SETS[44])
    return f"""
        sources AS (
            SELECT row_key, i.*, CASE WHEN source_column IN {feature_names}
                THEN coalesce(cells[list_position({feature_names}, source_column)], fill_value) ELSE 0 END AS source
            FROM (SELECT row_key, [{format_sql_list(feature_names, "{0}::DOUBLE")}] AS cells FROM {feature_source}), saved_inputs i
            WHERE feature_set IN (SELECT feature_set FROM {model_source})
        ), inputs AS MATERIALIZED (
            SELECT row_key, feature_set,
                list(
                    IF(category = -1, (source - center) / spread, (source = category)::DOUBLE) ORDER BY input_no
                ) AS vector
            FROM sources GROUP BY row_key, feature_set
        ), nodes AS MATERIALIZED (
            FROM saved_nodes JOIN {model_source} USING (model_key) LEFT JOIN saved_inputs USING (feature_set, input_name)
        ), input_values AS MATERIALIZED (
            SELECT row_key, feature_set, unnest(vector) AS value, generate_subscripts(vector, 1) AS input_no FROM inputs
        ), walk AS (
            SELECT row_key, model_key, tree_no, node_no FROM inputs JOIN nodes USING (feature_set) WHERE node_no = 0
            UNION ALL
            SELECT row_key, model_key, tree_no, IF(value <= cut, left_no, right_no)
            FROM walk JOIN nodes USING (model_key, tree_no, node_no)
            JOIN input_values USING (row_key, feature_set, input_no)
        ), terms AS (
            SELECT row_key, model_key, leaf_value AS term
            FROM walk JOIN nodes USING (model_key, tree_no, node_no) WHERE left_no = -1
            UNION ALL
            SELECT row_key, model_key, weight * value
            FROM saved_weights JOIN {model_source} USING (model_key) JOIN saved_inputs USING (feature_set, input_name)
            JOIN input_values USING (feature_set, input_no)
        ), outputs AS (
            SELECT row_key, feature_set, model, intercept + sum(term::DECIMAL(38, 20))::DOUBLE AS total,
                CASE combine WHEN 'logistic' THEN 1 / (1 + exp(-total))
                    WHEN 'average' THEN (total - intercept) / count(*) END AS probability,
                coalesce(probability > 0.5, total >= 0)::INT AS prediction
            FROM terms JOIN {model_source} USING (model_key) GROUP BY row_key, feature_set, model, combine, intercept
        )"""


def _thresholds_sql(score_source: str, score_expr: str) -> str:
    return f"""(
        SELECT feature_set, model, {score_expr} AS threshold,
            count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
            (sum(positives) OVER falling)::BIGINT AS tp, (sum(negatives) OVER falling)::BIGINT AS fp,
            nullif(sum(positives) OVER whole, 0) AS all_positives, nullif(sum(negatives) OVER whole, 0) AS all_negatives
        FROM {score_source} WHERE threshold IS NOT NULL GROUP BY feature_set, model, threshold
        WINDOW whole AS (PARTITION BY feature_set, model), falling AS (whole ORDER BY threshold DESC)
    )"""


def _metrics_sql(score_source: str) -> str:
    return f"""(
        SELECT feature_set, model, n, {format_sql_list(METRICS)}
        FROM (SELECT feature_set, model, count(*) AS n, {CONFUSION_COLUMNS} FROM {score_source} GROUP BY feature_set, model)
        JOIN (
            SELECT feature_set, model,
                sum(positives * (all_negatives - fp + negatives / 2)) / max(all_positives * all_negatives) AS roc_auc,
                coalesce(sum(positives / all_positives * tp / (tp + fp)), 0) AS pr_auc
            FROM {_thresholds_sql(score_source, "coalesce(probability, prediction)")} GROUP BY ALL
        ) USING (feature_set, model)
    )"""


def _ranked_metrics_sql(score_source: str) -> str:
    min_max_template = "IF(max({0}) OVER w > min({0}) OVER w, ({0} - min({0}) OVER w) / (max({0}) OVER w - min({0}) OVER w), 0)"
    return f"""(
        SELECT *, list_avg([{format_sql_list(METRICS, min_max_template)}]) AS composite_score,
            row_number() OVER (w ORDER BY f1 DESC, model)::INT AS f1_rank
        FROM {_metrics_sql(score_source)} WINDOW w AS (PARTITION BY feature_set)
    )"""


_CURVE_THRESHOLDS = _thresholds_sql(LOGGED_SCORES, "probability")
_THRESHOLD_DESC_WINDOW = "(PARTITION BY feature_set, model ORDER BY threshold DESC)"

METRICS_TABLE = f"FROM {_metrics_sql(LOGGED_SCORES)}"

METRICS_LONG = f"""
    SELECT feature_set, model, unnest({list(METRICS)}) AS metric, unnest([{format_sql_list(METRICS)}]) AS score
    FROM {_metrics_sql(LOGGED_SCORES)}"""

ROC_CURVE = f"""
    WITH corners AS (
        FROM {_CURVE_THRESHOLDS} WINDOW falling AS {_THRESHOLD_DESC_WINDOW}
        QUALIFY row_number() OVER falling = 1
            OR [positives, negatives] IS DISTINCT FROM lead([positives, negatives]) OVER falling
    )
    SELECT feature_set, model, row_number() OVER {_THRESHOLD_DESC_WINDOW} AS point_no, threshold, tp, fp,
        tp / all_positives AS tpr, fp / all_negatives AS fpr
    FROM corners
    UNION ALL
    SELECT DISTINCT feature_set, model, 0, NULL, 0, 0, 0 / all_positives, 0 / all_negatives FROM corners"""

PR_CURVE = f"""
    SELECT feature_set, model, row_number() OVER {_THRESHOLD_DESC_WINDOW} AS point_no, threshold,
        tp / (tp + fp) AS precision, coalesce(tp / all_positives, 1) AS recall
    FROM {_CURVE_THRESHOLDS}
    UNION ALL
    SELECT DISTINCT feature_set, model, 0, NULL, 1, 0 FROM {_CURVE_THRESHOLDS}"""

CONFUSION_MATRIX = f"""
    SELECT feature_set, model, cell.label, cell.prediction,
        count(*) FILTER (s.label = cell.label AND s.prediction = cell.prediction) AS n
    FROM {LOGGED_SCORES} s, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(label, prediction) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
    SELECT feature_set, model, pct::INT AS threshold_pct,
        CASE WHEN pct < 40 THEN 'Conservative' WHEN pct > 60 THEN 'Aggressive' END AS policy,
        {format_sql_list(("high", "medium", "low"), "count(*) FILTER (band = '{0}') AS n_{0}")},
        {format_sql_list(("high", "medium", "low"), "count(*) FILTER (band = '{0}' AND label = 1) AS defaults_{0}")},
        defaults_high / greatest(n_high, 1) AS precision, defaults_high / greatest(sum(label), 1) AS recall
    FROM (
        SELECT *, CASE WHEN probability >= pct / 100 THEN 'high'
            WHEN probability >= pct / 100 / 2 THEN 'medium' ELSE 'low' END AS band
        FROM {LOGGED_SCORES}, range(10, 91) t(pct) WHERE probability IS NOT NULL
    ) GROUP BY feature_set, model, pct"""

BEST_MODEL = f"""
    SELECT feature_set, model, f1, has_probability
    FROM (
        SELECT feature_set, model, count(probability) > 0 AS has_probability, {CONFUSION_COLUMNS}
        FROM {LOGGED_SCORES} GROUP BY feature_set, model
    ) QUALIFY row_number() OVER (PARTITION BY feature_set ORDER BY f1 DESC, model) = 1"""

PROBABILITY_HISTOGRAM = f"""
    WITH spans AS (
        SELECT *, IF(min(probability) OVER w = max(probability) OVER w, 0.5, 0) AS margin,
            min(probability) OVER w - margin AS lo, max(probability) OVER w + margin AS hi
        FROM {LOGGED_SCORES} SEMI JOIN ({BEST_MODEL}) USING (feature_set, model)
        WHERE probability IS NOT NULL WINDOW w AS (PARTITION BY feature_set)
    )
    SELECT feature_set, model, label, bin::INT AS bin_no, lo + bin * ((hi - lo) / 25) AS bin_low,
        bin_low + (hi - lo) / 25 AS bin_high,
        count(*) FILTER (least(floor(25 * (probability - lo) / (hi - lo)), 24) = bin) AS n,
        n / count(*) / ((hi - lo) / 25) AS density
    FROM spans, range(25) t(bin) GROUP BY feature_set, model, label, bin, lo, hi"""

COMPOSITE_RANKING = f"""
    SELECT feature_set, model, composite_score,
        row_number() OVER (PARTITION BY feature_set ORDER BY round(composite_score, 9) DESC, model)::INT
            AS composite_rank
    FROM {_ranked_metrics_sql(LOGGED_SCORES)}"""

SUMMARY_TABLE = f"""
    SELECT feature_set, model, f1_rank, {format_sql_list(METRICS, "round_even({0}, 3) AS {0}")} FROM {_ranked_metrics_sql(LOGGED_SCORES)}"""

FEATURE_SET_GAIN = f"""
    SELECT model, metric, {format_sql_list(("3", "18", "44"), "max(score) FILTER (feature_set = {0}) AS score_{0}")},
        IF(abs(score_18 - score_3) < 1e-12, 0, score_18 - score_3) AS gain_18,
        IF(abs(score_44 - score_18) < 1e-12, 0, score_44 - score_18) AS gain_44,
        first(feature_set ORDER BY round(score, 9) DESC, feature_set) FILTER (score IS NOT NULL) AS best_set
    FROM ({METRICS_LONG}) GROUP BY model, metric"""

TOP_FEATURE_IMPORTANCES = """
    WITH splits AS (
        SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY model_key, tree_no), 0) AS gain_share
        FROM saved_nodes WHERE left_no != -1
    ), credits AS (
        SELECT feature_set, model, input_no, input_name,
            coalesce(IF(model = 'regularized_boosting', avg(gain), sum(gain_share)), 0) AS credit,
            coalesce(credit / nullif(sum(credit) OVER (PARTITION BY feature_set, model), 0), 0) AS importance
        FROM saved_models JOIN saved_inputs USING (feature_set) LEFT JOIN splits USING (model_key, input_name)
        WHERE model IN ('decision_tree', 'random_forest', 'regularized_boosting')
        GROUP BY feature_set, model, input_no, input_name
    )
    SELECT feature_set, model, row_number() OVER strongest::INT AS importance_rank, input_name, importance
    FROM credits WINDOW strongest AS (PARTITION BY feature_set, model ORDER BY round(importance, 12) DESC, input_no)
    QUALIFY importance_rank <= 10"""

SAVED_MODEL_SCORES = f"""
    WITH RECURSIVE {SPLIT_AND_FOLDS},
    {saved_model_output_ctes(features_sql("(SELECT id AS row_key, * FROM split_accounts WHERE split = 'test')"))}
    SELECT feature_set, model, id, label, prediction, probability FROM outputs JOIN card_accounts ON id = row_key"""

SAVED_MODEL_COMPARISON = f"WITH scores AS MATERIALIZED ({SAVED_MODEL_SCORES}) FROM {_ranked_metrics_sql('scores')}"

AUC_DIFFERENCES = f"""
    WITH scores AS (SELECT *, coalesce(probability, prediction) AS score FROM {LOGGED_SCORES}),
    shared AS MATERIALIZED (
        SELECT feature_set, a.model AS model_a, b.model AS model_b, id, label, a.score AS a, b.score AS b
        FROM scores a JOIN scores b USING (feature_set, id, label) WHERE a.model < b.model
    ), placed AS (
        SELECT own.feature_set, own.model_a, own.model_b, own.id, own.label,
            {format_sql_list("ab", "avg((1 + sign(own.{0} - other.{0}) * (own.label - other.label)) / 2) AS {0}")}
        FROM shared own LEFT JOIN shared other
            ON (own.feature_set, own.model_a, own.model_b, own.label)
                = (other.feature_set, other.model_a, other.model_b, 1 - other.label)
        GROUP BY ALL
    )
    SELECT feature_set, model_a, model_b, count(*) AS n, sum(label)::BIGINT AS n_defaults,
        avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
        sqrt(var_samp(a - b) FILTER (label = 1) / n_defaults + var_samp(a - b) FILTER (label = 0) / (n - n_defaults))
            AS std_error,
        abs(auc_a - auc_b) > 1.96 * std_error + 1e-12 AS significant
    FROM placed GROUP BY feature_set, model_a, model_b"""
