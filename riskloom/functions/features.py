"""The 24 behavioural features derived from six months of statuses, bills and payments.

Aggregations across months are unrolled into scalar SQL to benefit from codegen, since higher-order array
functions would be interpreted. Aggregations skip null months, counts are never null, and a difference is null
if either operand is null. Catalyst prunes unselected features along with their source columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.schema import BILL_COLUMNS, FEATURES, PAYMENT_COLUMNS, STATUS_COLUMNS

SEVERE_STATUS = 2
HIGH_UTILIZATION = 0.8


@dataclass(frozen=True)
class FeatureFormulas:
    """Formulas that differ between training and serving, as SQL templates over one month's bill and payment."""

    utilization: str
    pay_ratio: str
    underpaid: str
    lost_degrees_of_freedom: int


TRAINING_FORMULAS = FeatureFormulas(
    utilization="try_divide({bill}, limit_bal + 1D)",
    pay_ratio="{payment} / (abs({bill}) + 1D)",
    underpaid="{ratio} < 0.2D",
    lost_degrees_of_freedom=1,
)
SERVING_FORMULAS = FeatureFormulas(
    utilization="{bill} / greatest(limit_bal, 1D)",
    pay_ratio="IF({bill} > 0, {payment} / greatest({bill}, 1D), 1D)",
    underpaid="{payment} < {bill}",
    lost_degrees_of_freedom=0,
)

# Features subject to training-serving skew because their values depend on which formulas are used.
SKEWED_FEATURES = (
    "bill_std",
    "pay_std",
    "bill_utilization_mean",
    "bill_utilization_max",
    "high_util_count",
    "pay_ratio_mean",
    "pay_ratio_min",
    "underpay_count",
)

_UTILIZATION_COLUMNS = tuple(f"_utilization{month}" for month in range(1, 7))
_PAY_RATIO_COLUMNS = tuple(f"_pay_ratio{month}" for month in range(1, 7))
_MONTHLY_COLUMNS = [
    {"bill": bill, "payment": payment, "utilization": utilization, "ratio": ratio}
    for bill, payment, utilization, ratio in zip(
        BILL_COLUMNS, PAYMENT_COLUMNS, _UTILIZATION_COLUMNS, _PAY_RATIO_COLUMNS
    )
]


def with_features(
    accounts_df: DataFrame, formulas: FeatureFormulas = TRAINING_FORMULAS
) -> DataFrame:
    """Append the 24 feature columns, replacing any that already exist. Each row is computed independently."""
    passthrough_cols = [
        f"`{name}`" for name in accounts_df.columns if name not in FEATURES
    ]
    intermediate_df = accounts_df.selectExpr(
        *passthrough_cols,
        *(
            f"{formulas.utilization.format(**month)} AS {month['utilization']}"
            for month in _MONTHLY_COLUMNS
        ),
        *(
            f"{formulas.pay_ratio.format(**month)} AS {month['ratio']}"
            for month in _MONTHLY_COLUMNS
        ),
        f"{_mean(BILL_COLUMNS)} AS bill_mean",
        f"{_mean(PAYMENT_COLUMNS)} AS pay_mean",
    )
    exprs = (
        _delinquency_features() | _amount_features(formulas) | _ratio_features(formulas)
    )
    return intermediate_df.selectExpr(
        *passthrough_cols, *(f"{exprs.get(name, name)} AS {name}" for name in FEATURES)
    )


def _delinquency_features() -> dict[str, str]:
    return {
        "delq_max": _greatest(STATUS_COLUMNS),
        "delq_mean": _mean(STATUS_COLUMNS),
        "delq_count_positive": _count_true(
            [f"{status} > 0" for status in STATUS_COLUMNS]
        ),
        "delq_count_severe": _count_true(
            [f"{status} >= {SEVERE_STATUS}" for status in STATUS_COLUMNS]
        ),
        "delq_recent": STATUS_COLUMNS[0],
        "delq_trend": f"try_subtract({STATUS_COLUMNS[0]}, {STATUS_COLUMNS[-1]})",
        "ever_severe_delq": f"IF({_greatest(STATUS_COLUMNS)} >= {SEVERE_STATUS}, 1, 0)",
    }


def _amount_features(formulas: FeatureFormulas) -> dict[str, str]:
    exprs = {
        "zero_pay_count": _count_true(
            [f"{payment} = 0" for payment in PAYMENT_COLUMNS]
        ),
        "avg_bill_minus_pay": "bill_mean - pay_mean",
        "recent_bill_minus_pay": f"{BILL_COLUMNS[0]} - {PAYMENT_COLUMNS[0]}",
    }
    for prefix, columns in (("bill", BILL_COLUMNS), ("pay", PAYMENT_COLUMNS)):
        exprs[f"{prefix}_max"] = _greatest(columns)
        exprs[f"{prefix}_std"] = _stddev(
            columns, f"{prefix}_mean", formulas.lost_degrees_of_freedom
        )
        exprs[f"{prefix}_trend"] = f"{columns[0]} - {columns[-1]}"
    return exprs


def _ratio_features(formulas: FeatureFormulas) -> dict[str, str]:
    return {
        "bill_utilization_mean": _mean(_UTILIZATION_COLUMNS),
        "bill_utilization_max": _greatest(_UTILIZATION_COLUMNS),
        "high_util_count": _count_true(
            [f"{column} > {HIGH_UTILIZATION}D" for column in _UTILIZATION_COLUMNS]
        ),
        "pay_ratio_mean": _mean(_PAY_RATIO_COLUMNS),
        "pay_ratio_min": _least(_PAY_RATIO_COLUMNS),
        "underpay_count": _count_true(
            [formulas.underpaid.format(**month) for month in _MONTHLY_COLUMNS]
        ),
    }


def _greatest(columns: Sequence[str]) -> str:
    return f"greatest({', '.join(columns)})"


def _least(columns: Sequence[str]) -> str:
    return f"least({', '.join(columns)})"


def _count_true(conditions: Sequence[str]) -> str:
    return "(" + " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) + ")"


def _count_non_null(columns: Sequence[str]) -> str:
    return "(" + " + ".join(f"double({column} IS NOT NULL)" for column in columns) + ")"


def _sum(terms: Sequence[str]) -> str:
    return "(" + " + ".join(f"coalesce({term}, 0D)" for term in terms) + ")"


def _mean(columns: Sequence[str]) -> str:
    return f"try_divide({_sum(columns)}, {_count_non_null(columns)})"


def _stddev(columns: Sequence[str], mean: str, ddof: int) -> str:
    """Return SQL for the row-wise standard deviation of the columns.

    The result is exactly 0 unless at least two values differ, regardless of rounding error in the mean.
    """
    sum_of_squares = _sum(
        [f"({column} - {mean}) * ({column} - {mean})" for column in columns]
    )
    variance = f"{sum_of_squares} / ({_count_non_null(columns)} - {ddof})"
    return f"IF({_greatest(columns)} > {_least(columns)}, sqrt({variance}), 0D)"
