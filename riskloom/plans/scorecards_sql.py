"""DuckDB SQL equivalents of the queries in ``scorecards``."""

from riskloom.models.scorecard import SETTINGS
from riskloom.plans.accounts_sql import format_sql_list
from riskloom.plans.evaluation_sql import CONFUSION_COLUMNS
from riskloom.plans.preparation_sql import preparation_ctes
from riskloom.schema import FEATURE_SETS


def _build_scored_ctes(scorecard_source: str) -> str:
    return f"""
        {preparation_ctes(FEATURE_SETS[3])}, scored AS (
            SELECT card_id, id, split, label,
                IF(pay_0 > x6_t, x6_w, 0) + IF(limit_bal < x1_t, x1_w, 0) + IF(pay_amt1 < x18_t, x18_w, 0) AS score,
                (score >= pred_thresh)::INT AS prediction
            FROM prepared, {scorecard_source}
        )"""


_DEFAULT_CARD = f"(VALUES (0, 3, 0.5, 1.0, 0.7, 2, 1, 1)) card(card_id, {format_sql_list(SETTINGS)})"

_WINNERS_CTES = f"""
    {_build_scored_ctes("scorecards")}, accuracies AS (
        SELECT outer_fold, held_out, inner_fold, card_id, count(*) AS n, avg((label = prediction)::INT) AS accuracy
        FROM scored JOIN folds USING (id, label) WHERE outer_fold > 0 GROUP BY ALL
    ), winners AS (
        SELECT outer_fold, card_id, avg(accuracy) FILTER (NOT held_out) AS inner_score,
            max(n) FILTER (held_out) AS n_held_out, max(accuracy) FILTER (held_out) AS outer_score
        FROM accuracies GROUP BY outer_fold, card_id HAVING n_held_out > 0
        QUALIFY row_number() OVER (PARTITION BY outer_fold ORDER BY round(inner_score, 12) DESC, card_id) = 1
    )"""

DEFAULT_PREDICTIONS = (
    f"WITH {_build_scored_ctes(_DEFAULT_CARD)} SELECT * EXCLUDE (card_id) FROM scored"
)

DEFAULT_HOLDOUT_METRICS = f"WITH {_build_scored_ctes(_DEFAULT_CARD)} SELECT {CONFUSION_COLUMNS} FROM scored WHERE split = 'test'"

BACKTEST = f"""
    WITH {_build_scored_ctes("scorecards")}
    SELECT *, row_number() OVER (ORDER BY tp + tn DESC, card_id)::INT AS accuracy_rank
    FROM (SELECT card_id, {CONFUSION_COLUMNS} FROM scored WHERE split != 'test' GROUP BY card_id)"""

FOLD_WINNERS = f"WITH {_WINNERS_CTES} FROM winners"

MODAL_CHOICE = f"""
    WITH {_WINNERS_CTES}, chosen AS (
        SELECT {format_sql_list(SETTINGS)}, count(*)::INT AS votes, min(outer_fold) AS first_fold, min(card_id) AS example
        FROM winners JOIN scorecards USING (card_id) GROUP BY ALL ORDER BY votes DESC, first_fold LIMIT 1
    )
    SELECT * EXCLUDE (example),
        (SELECT avg(outer_score) FROM winners) AS cv_mean, (SELECT stddev_pop(outer_score) FROM winners) AS cv_std,
        (SELECT avg((label = prediction)::INT) FROM scored WHERE split = 'test' AND card_id = example) AS test_accuracy
    FROM chosen"""
