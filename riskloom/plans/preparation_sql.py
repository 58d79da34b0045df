"""DuckDB SQL equivalents of the queries in ``preparation``."""

from collections.abc import Sequence

from riskloom.plans.accounts_sql import features_sql, format_sql_list, unpivot_sql
from riskloom.schema import DEMOGRAPHIC_COLUMNS, FEATURE_SETS

NUMERIC_INPUTS = [name for name in FEATURE_SETS[44] if name != "ever_severe_delq"]

# CTEs for the stratified split (split_accounts) and the nested cross-validation assignments (folds).
SPLIT_AND_FOLDS = """
    split_accounts AS (
        SELECT *, CASE
            WHEN 100 * row_number() OVER shuffled <= 70 * count(*) OVER (PARTITION BY label) THEN 'train'
            WHEN 100 * row_number() OVER shuffled <= 85 * count(*) OVER (PARTITION BY label) THEN 'val'
            ELSE 'test' END AS split
        FROM card_accounts WINDOW shuffled AS (PARTITION BY label ORDER BY md5('split:42:' || id), id)
    ), own_folds AS (
        SELECT id, label,
            1 + (row_number() OVER (PARTITION BY label ORDER BY md5('outer:42:' || id), id) - 1) % 5 AS own
        FROM split_accounts WHERE split != 'test'
    ), folds AS (
        SELECT id, outer_fold, label, own = outer_fold AS held_out,
            CASE WHEN own != outer_fold THEN 1 + (row_number() OVER shuffled - 1) % 3 END::INT AS inner_fold
        FROM (SELECT *, unnest(range(6))::INT AS outer_fold FROM own_folds)
        WINDOW shuffled AS (PARTITION BY outer_fold, label, own = outer_fold ORDER BY md5('inner:42:' || id), id)
    )"""


def preparation_ctes(numeric_columns: Sequence[str]) -> str:
    """Extend ``SPLIT_AND_FOLDS`` with CTEs for per-column statistics and the preprocessed accounts."""
    z_scores = format_sql_list(
        numeric_columns,
        "max((coalesce(value, fill) - mean) / deviation) FILTER (column_name = '{0}') AS {0}",
    )
    return f"""
        {SPLIT_AND_FOLDS}, cells AS (
            FROM {unpivot_sql(features_sql("split_accounts"), numeric_columns, "id, split, label, ever_severe_delq")}
        ), statistics AS (
            SELECT column_name, fill, favg(coalesce(value, fill)) AS mean,
                IF(min(value) = max(value), 1, stddev_pop(coalesce(value, fill))) AS deviation
            FROM cells JOIN (
                SELECT column_name, median(value) AS fill FROM cells WHERE split = 'train' GROUP BY column_name
            ) USING (column_name)
            WHERE split = 'train' AND fill IS NOT NULL GROUP BY column_name, fill
        ), severities AS (
            SELECT ever_severe_delq AS category, count(*) AS copies FROM cells WHERE split = 'train' GROUP BY ALL
        ), prepared AS (
            SELECT id, split, {z_scores},
                (ever_severe_delq = (SELECT category FROM severities WHERE category = 0))::DOUBLE AS ever_severe_delq_0,
                (ever_severe_delq = (SELECT category FROM severities WHERE category = 1))::DOUBLE AS ever_severe_delq_1,
                label
            FROM cells LEFT JOIN statistics USING (column_name) GROUP BY id, split, label, ever_severe_delq
        )"""


STRATIFIED_SPLIT = f"WITH {SPLIT_AND_FOLDS} SELECT id, label, split FROM split_accounts"

STRATIFIED_FOLDS = f"WITH {SPLIT_AND_FOLDS} FROM folds"

PREPARED_ACCOUNTS = f"WITH {preparation_ctes(NUMERIC_INPUTS)} FROM prepared"

MODEL_INPUTS = f"""
    WITH {preparation_ctes(NUMERIC_INPUTS)}
    SELECT row_number() OVER (ORDER BY role DESC, place)::INT AS input_no, * EXCLUDE (place)
    FROM (
        SELECT list_position({NUMERIC_INPUTS}, column_name) AS place, column_name AS input_name,
            'numeric' AS role, fill, mean, deviation
        FROM statistics
        UNION ALL
        SELECT category, 'ever_severe_delq_' || category, 'categorical',
            first(category) OVER (ORDER BY copies DESC, category), NULL, NULL
        FROM severities
    )"""

DEVELOPMENT_WEIGHTS = f"""
    WITH {SPLIT_AND_FOLDS}
    SELECT id, label, avg(label) OVER () AS default_rate,
        count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
        IF(label = 1, sum(1 - label) OVER () / sum(label) OVER (), 1) AS positive_weight
    FROM split_accounts WHERE split != 'test'"""

ENCODED_CATEGORIES = f"""
    WITH {SPLIT_AND_FOLDS}, cells AS (
        FROM {unpivot_sql("split_accounts", DEMOGRAPHIC_COLUMNS, "id, split")}
    ), categories AS (
        SELECT column_name, value AS category,
            first(value) OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS fill
        FROM cells WHERE split = 'train' AND value IS NOT NULL GROUP BY column_name, value
    )
    SELECT id, split, {format_sql_list(DEMOGRAPHIC_COLUMNS, "max(coalesce(value, fill)::INT) FILTER (column_name = '{0}') AS {0}")},
        coalesce(
            list(
                (coalesce(value, fill) = category)::INT
                ORDER BY list_position({list(DEMOGRAPHIC_COLUMNS)}, column_name), category
            )
            FILTER (category IS NOT NULL), []
        ) AS encoded
    FROM cells LEFT JOIN categories USING (column_name) GROUP BY id, split"""
