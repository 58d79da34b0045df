"""Names, types and groups of the account columns. Monthly series are ordered from newest to oldest."""

from pyspark.sql import DataFrame

STATUS_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in range(1, 7))
DEMOGRAPHIC_COLUMNS = ("sex", "education", "marriage")

FIELDS = (
    "limit_bal",
    *DEMOGRAPHIC_COLUMNS,
    "age",
    *STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
FIELD_TYPES = {
    name: "int" if name in (*DEMOGRAPHIC_COLUMNS, "age", *STATUS_COLUMNS) else "double"
    for name in FIELDS
}

# Fields supplied by an applicant. Demographic columns are never used as model inputs.
INPUTS = tuple(name for name in FIELDS if name not in DEMOGRAPHIC_COLUMNS)

# The engineered features, in table order.
DELINQUENCY_FEATURES = (
    "delq_max",
    "delq_mean",
    "delq_count_positive",
    "delq_count_severe",
    "delq_recent",
    "delq_trend",
    "ever_severe_delq",
)
AMOUNT_FEATURES = (
    "bill_mean",
    "bill_max",
    "bill_std",
    "bill_trend",
    "pay_mean",
    "pay_max",
    "pay_std",
    "pay_trend",
    "zero_pay_count",
)
RATIO_FEATURES = (
    "bill_utilization_mean",
    "bill_utilization_max",
    "high_util_count",
    "pay_ratio_mean",
    "pay_ratio_min",
    "underpay_count",
)
PRESSURE_FEATURES = ("avg_bill_minus_pay", "recent_bill_minus_pay")
FEATURES = (
    *DELINQUENCY_FEATURES,
    *AMOUNT_FEATURES,
    *RATIO_FEATURES,
    *PRESSURE_FEATURES,
)

CATEGORICAL_COLUMNS = (*DEMOGRAPHIC_COLUMNS, "ever_severe_delq")

# Feature sets are keyed by their number of features.
FEATURE_SETS = {
    3: ("limit_bal", "pay_0", "pay_amt1"),
    18: (*STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS),
    44: (*INPUTS, *FEATURES),
}

# Sheets and forms use codes: X1..X23 for the fields, X24..X47 for the features and Y for the label.
COLUMN_CODES = {
    name: f"X{index}" for index, name in enumerate((*FIELDS, *FEATURES), 1)
} | {"label": "Y"}
SHEET_CELLS = tuple(COLUMN_CODES[name].lower() for name in (*FIELDS, "label"))

# Headers that sheets use for the label column.
LONG_LABEL_HEADER = "default payment next month"
LABEL_HEADERS = ("Y", "DEFAULT", LONG_LABEL_HEADER)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any required column is missing from the DataFrame."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def with_canonical_names(df: DataFrame) -> DataFrame:
    """Rename column codes and sheet headers to the canonical column names.

    If there is no id column, the first column is renamed to ``id`` unless it is a known field, feature or label.
    """
    alias_to_name = {header.lower(): "label" for header in LABEL_HEADERS} | {"id": "id"}
    for name, code in COLUMN_CODES.items():
        alias_to_name[name] = alias_to_name[code.lower()] = name
    names = [alias_to_name.get(column.strip().lower(), column) for column in df.columns]
    if "id" not in names and names[0] not in COLUMN_CODES:
        names[0] = "id"
    return df.toDF(*names)
