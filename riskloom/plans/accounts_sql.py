"""DuckDB SQL equivalents of the queries in ``accounts``."""

from collections.abc import Sequence

from riskloom.schema import (
    AMOUNT_FEATURES,
    BILL_COLUMNS,
    DELINQUENCY_FEATURES,
    FEATURE_SETS,
    FEATURES,
    FIELDS,
    PAYMENT_COLUMNS,
    PRESSURE_FEATURES,
    RATIO_FEATURES,
    STATUS_COLUMNS,
)


def format_sql_list(names: Sequence[str], template: str = "{0}") -> str:
    return ", ".join(template.format(name) for name in names)


def features_sql(source: str, serving: bool = False) -> str:
    """Build a subquery that adds the 24 engineered features to the source columns."""

    def monthly_array_sql(template: str) -> str:
        return (
            "["
            + ", ".join(
                template.format(b=bill, p=payment)
                for bill, payment in zip(BILL_COLUMNS, PAYMENT_COLUMNS)
            )
            + "]"
        )

    def count_if_sql(array_expr: str, condition: str) -> str:
        return f"len([x FOR x IN {array_expr} IF {condition}])::INT"

    statuses, bills, payments = (
        f"[{format_sql_list(columns)}]"
        for columns in (STATUS_COLUMNS, BILL_COLUMNS, PAYMENT_COLUMNS)
    )
    if serving:
        utilizations = monthly_array_sql("{b} / greatest(limit_bal, 1)")
        pay_ratios = monthly_array_sql(
            "CASE WHEN {b} > 0 THEN {p} / greatest({b}, 1) ELSE 1 END"
        )
        underpay_count = count_if_sql(monthly_array_sql("{p} < {b}"), "x")
        stddev_func = "list_stddev_pop"
    else:
        utilizations = monthly_array_sql("{b} / nullif(limit_bal + 1, 0)")
        pay_ratios = monthly_array_sql("{p} / (abs({b}) + 1)")
        underpay_count = count_if_sql(pay_ratios, "x < 0.2")
        stddev_func = "list_stddev_samp"
    return f"""(
        SELECT *,
            list_max({statuses}) AS delq_max, list_avg({statuses}) AS delq_mean,
            {count_if_sql(statuses, "x > 0")} AS delq_count_positive, {count_if_sql(statuses, "x >= 2")} AS delq_count_severe,
            pay_0 AS delq_recent, try(pay_0 - pay_6) AS delq_trend,
            coalesce(list_max({statuses}) >= 2, false)::INT AS ever_severe_delq,
            list_avg({bills}) AS bill_mean, list_max({bills}) AS bill_max,
            coalesce({stddev_func}({bills}), 0) AS bill_std, bill_amt1 - bill_amt6 AS bill_trend,
            list_avg({payments}) AS pay_mean, list_max({payments}) AS pay_max,
            coalesce({stddev_func}({payments}), 0) AS pay_std, pay_amt1 - pay_amt6 AS pay_trend,
            {count_if_sql(payments, "x = 0")} AS zero_pay_count,
            list_avg({utilizations}) AS bill_utilization_mean, list_max({utilizations}) AS bill_utilization_max,
            {count_if_sql(utilizations, "x > 0.8")} AS high_util_count,
            list_avg({pay_ratios}) AS pay_ratio_mean, list_min({pay_ratios}) AS pay_ratio_min, {underpay_count} AS underpay_count,
            list_avg({bills}) - list_avg({payments}) AS avg_bill_minus_pay, bill_amt1 - pay_amt1 AS recent_bill_minus_pay
        FROM {source}
    )"""


def unpivot_sql(
    source: str, columns: Sequence[str], id_columns: str = "id, label"
) -> str:
    """Build a subquery that unpivots ``columns`` into (column_name, value) rows."""
    values = format_sql_list(columns, "{0}::DOUBLE")
    return f"(SELECT {id_columns}, unnest({list(columns)}) AS column_name, unnest([{values}]) AS value FROM {source})"


def pearson_sql(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}"
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def _correlation_rank_sql(
    source: str, columns: Sequence[str], target_column: str
) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY round(abs_corr, 9) DESC NULLS LAST, column_name)::INT AS corr_rank
        FROM (
            SELECT column_name, count(value + anchor) AS n, abs({pearson_sql("value", "anchor")}) AS abs_corr
            FROM {unpivot_sql(source, columns, f"{target_column} AS anchor")} GROUP BY column_name
        )"""


_PROFILED_VALUES = unpivot_sql("card_accounts", (*FIELDS, "label"))
_INDICATORS = unpivot_sql(
    "(SELECT * REPLACE (limit_bal / 1000 AS limit_bal) FROM card_accounts)",
    ("limit_bal", "pay_0", "pay_amt1"),
)
_INDICATORS_WITH_FENCES = f"""
    {_INDICATORS} JOIN (
        SELECT label, column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
            quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM {_INDICATORS} GROUP BY label, column_name HAVING n > 0
    ) USING (label, column_name)"""

DELINQUENCY = f"SELECT id, {format_sql_list(DELINQUENCY_FEATURES)} FROM {features_sql('card_accounts')}"

BILLS_AND_PAYMENTS = f"SELECT id, {format_sql_list(AMOUNT_FEATURES + PRESSURE_FEATURES)} FROM {features_sql('card_accounts')}"

UTILIZATION = (
    f"SELECT id, {format_sql_list(RATIO_FEATURES)} FROM {features_sql('card_accounts')}"
)

COLUMN_SUMMARIES = f"""
    SELECT column_name, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
        stddev_samp(value) AS stddev, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
        median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
    FROM {_PROFILED_VALUES} GROUP BY column_name"""

CLASS_DISTRIBUTION = """
    SELECT *, printf('%.1f%%', round_even(share_pct, 1)) AS share_text
    FROM (
        SELECT label, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS share_pct
        FROM card_accounts GROUP BY label
    )"""

CORRELATION_MATRIX = f"""
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
        {pearson_sql("a.value", "b.value")} AS r
    FROM {_PROFILED_VALUES} a JOIN {_PROFILED_VALUES} b USING (id) GROUP BY ALL"""

LABEL_CORRELATION_RANK = f"""
    SELECT *, printf('%.4f', abs_corr) AS corr_text FROM ({_correlation_rank_sql("card_accounts", FIELDS, "label")})"""

ANCHOR_CORRELATION_RANK = _correlation_rank_sql(
    "card_accounts", (*FIELDS, "label"), "limit_bal"
)

ENGINEERED_CORRELATION_RANK = f"""
    SELECT column_name, column_name IN {FEATURES} AS engineered, n, abs_corr, corr_rank
    FROM ({_correlation_rank_sql(features_sql("card_accounts"), FEATURE_SETS[44], "label")})"""

STATS_BY_LABEL = f"""
    SELECT label, column_name, count(value) AS n, avg(value) AS mean, median(value) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM {_INDICATORS} GROUP BY ALL"""

BOX_STATS = f"""
    SELECT label, column_name, n, q1, median, q3,
        least(q1, min(value) FILTER (value >= low)) AS whisker_low,
        greatest(q3, max(value) FILTER (value <= high)) AS whisker_high,
        count(*) FILTER (value < low) AS n_low, count(*) FILTER (value > high) AS n_high
    FROM {_INDICATORS_WITH_FENCES} GROUP BY label, column_name, n, q1, median, q3"""

BOX_OUTLIERS = f"""
    SELECT id, column_name, label, value AS observed, IF(value < low, 'low', 'high') AS side
    FROM {_INDICATORS_WITH_FENCES} WHERE value NOT BETWEEN low AND high"""

DENSITY_BY_LABEL = """
    WITH extents AS (
        SELECT label, stddev_samp(pay_amt1) * pow(count(pay_amt1), -0.2) AS h,
            min(pay_amt1) - 2 * h AS low, max(pay_amt1) + 2 * h AS high
        FROM card_accounts GROUP BY label HAVING min(pay_amt1) < max(pay_amt1)
    ), grid AS (
        SELECT *, low + point_no * (high - low) / 99 AS amount
        FROM (SELECT *, unnest(range(100))::INT AS point_no FROM extents)
    ), curves AS (
        SELECT label, point_no, amount, h,
            avg(exp(-pow((amount - pay_amt1) / h, 2) / 2)) / h / sqrt(2 * pi()) AS density
        FROM grid JOIN card_accounts USING (label) GROUP BY label, point_no, amount, h
    )
    SELECT label, point_no, amount, IF(density < 1e-30, 0, density) AS density, h AS bandwidth FROM curves"""
