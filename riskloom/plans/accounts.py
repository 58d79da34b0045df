"""Features and exploratory statistics of the labelled accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.features import with_features
from riskloom.operators import correlation, profiling
from riskloom.schema import (
    AMOUNT_FEATURES,
    DELINQUENCY_FEATURES,
    FEATURE_SETS,
    FEATURES,
    FIELDS,
    PRESSURE_FEATURES,
    RATIO_FEATURES,
)
from riskloom.sizing import spread
from riskloom.sources.tables import read_accounts

_PROFILED_COLUMNS = (*FIELDS, "label")


def delinquency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency severity, frequency and recency for each account."""
    return with_features(read_accounts(spark, data_dir)).select(
        "id", *DELINQUENCY_FEATURES
    )


def bill_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level, dispersion and trend of each account's bills and payments, and its unpaid amounts."""
    return with_features(read_accounts(spark, data_dir)).select(
        "id", *AMOUNT_FEATURES, *PRESSURE_FEATURES
    )


def utilization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit utilization and repayment ratios for each account."""
    return with_features(read_accounts(spark, data_dir)).select("id", *RATIO_FEATURES)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every field and the label."""
    return profiling.describe(read_accounts(spark, data_dir), _PROFILED_COLUMNS)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns in a single scan, with quartiles within 0.1% in rank and distinct counts within 5%."""
    return profiling.describe_approximately(
        spread(read_accounts(spark, data_dir)), _PROFILED_COLUMNS
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of defaults and non-defaults."""
    return profiling.class_distribution(read_accounts(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all fields and the label."""
    return correlation.correlation_matrix(
        read_accounts(spark, data_dir), _PROFILED_COLUMNS
    )


def label_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fields by absolute correlation with the label."""
    return correlation.label_correlations(read_accounts(spark, data_dir), FIELDS)


def anchor_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fields and the label by absolute correlation with the credit limit."""
    return correlation.anchor_correlations(
        read_accounts(spark, data_dir), _PROFILED_COLUMNS, "limit_bal"
    )


def engineered_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank engineered features alongside their raw inputs by absolute correlation with the label."""
    features = with_features(spread(read_accounts(spark, data_dir)))
    ranked = correlation.anchor_correlations(features, FEATURE_SETS[44], "label")
    is_engineered = col("column_name").isin(*FEATURES).alias("engineered")
    return ranked.select("column_name", is_engineered, "n", "abs_corr", "corr_rank")


def stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credit limit, latest status and latest payment for defaults and non-defaults."""
    return profiling.stats_by_label(
        profiling.risk_indicators(read_accounts(spark, data_dir))
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of credit limit, latest status and latest payment for each class."""
    return profiling.box_stats(
        profiling.risk_indicators(read_accounts(spark, data_dir))
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with values outside the box plot fences of ``box_stats``."""
    outliers = profiling.box_outliers(
        profiling.risk_indicators(read_accounts(spark, data_dir), keep=["id"])
    )
    return outliers.selectExpr(
        "id", "column_name", "label", "value AS observed", "side"
    )


def density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the latest payment in each class, for a violin plot."""
    return profiling.density_by_label(read_accounts(spark, data_dir), "pay_amt1")
