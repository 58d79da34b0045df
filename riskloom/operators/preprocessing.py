"""Imputation, scaling and one-hot encoding, fitted on training rows and applied as one projection."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom import storage
from riskloom.functions import literals
from riskloom.functions.features import with_features
from riskloom.operators import summaries
from riskloom.operators.splitting import SplitOptions, with_split
from riskloom.schema import CATEGORICAL_COLUMNS, FEATURES
from riskloom.session import map_concurrently
from riskloom.sizing import collect_bounded, has_few_input_splits

MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class ModelInput:
    """A model input derived from a source column, as either a z-score or a one-hot indicator."""

    name: str
    source_column: str
    fill_value: float
    center: float = 0.0
    spread: float = 1.0
    category: int | None = None

    @property
    def typical_value(self) -> float:
        """The transformed value of the source column's median, or of its mode if categorical."""
        if self.category is not None:
            return float(self.fill_value == self.category)
        return (self.fill_value - self.center) / self.spread

    def sql(self, available_columns: Sequence[str]) -> str:
        """Build the SQL expression. Nulls are imputed with ``fill_value``; a missing column is 0 before scaling."""
        value_expr = "0D"
        if self.source_column in available_columns:
            value_expr = f"coalesce(double(`{self.source_column}`), {literals.double(self.fill_value)})"
        if self.category is not None:
            return f"double({value_expr} = {self.category})"
        return f"({value_expr} - {literals.double(self.center)}) / {literals.double(self.spread)}"


class FittedPreprocessor(Model):
    """A fitted model whose ``transform`` replaces source columns with the ordered model inputs."""

    def __init__(self, inputs: Sequence[ModelInput]):
        super().__init__()
        self.inputs = tuple(inputs)

    @property
    def input_names(self) -> list[str]:
        return [item.name for item in self.inputs]

    def restricted_to(self, columns: Sequence[str]) -> "FittedPreprocessor":
        """Return a preprocessor for a subset of the columns. Statistics are per column, so no refit is needed."""
        return FittedPreprocessor(
            [item for item in self.inputs if item.source_column in columns]
        )

    def matches(self, other: "FittedPreprocessor") -> bool:
        """Check that input names and fitted statistics match, allowing for rounding due to summation order."""
        self_stats, other_stats = (
            [(item.fill_value, item.center, item.spread) for item in model.inputs]
            for model in (self, other)
        )
        return self.input_names == other.input_names and np.allclose(
            self_stats, other_stats, rtol=1e-9, atol=1e-12
        )

    def vector_sql(self, available_columns: Sequence[str]) -> str:
        """Build a SQL array expression that computes all model inputs from the raw columns."""
        return (
            f"array({', '.join(item.sql(available_columns) for item in self.inputs)})"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = dataset.columns
        replaced_columns = {item.source_column for item in self.inputs}.union(
            self.input_names
        )
        return dataset.selectExpr(
            *(f"`{name}`" for name in columns if name not in replaced_columns),
            *(f"{item.sql(columns)} AS `{item.name}`" for item in self.inputs),
        )


class Preprocessor(Estimator):
    """An estimator that fits imputation, scaling and one-hot encoding for the given columns.

    Numeric columns come first. Each is imputed with its median and then standardised. Categorical columns
    are imputed with their mode and one-hot encoded over the observed values. All-null columns produce
    no model input.
    """

    def __init__(self, columns: Sequence[str], exact_medians: bool = True):
        super().__init__()
        self.numeric = [name for name in columns if name not in CATEGORICAL_COLUMNS]
        self.categorical = [name for name in columns if name in CATEGORICAL_COLUMNS]
        self.exact_medians = exact_medians

    def _fit(self, dataset: DataFrame) -> FittedPreprocessor:
        numeric_inputs, categorical_inputs = map_concurrently(
            dataset.sparkSession,
            lambda fit: fit(dataset),
            (self._numeric_inputs, self._indicator_inputs),
        )
        return FittedPreprocessor(numeric_inputs + categorical_inputs)

    def _numeric_inputs(self, train_df: DataFrame) -> list[ModelInput]:
        if not self.numeric:
            return []
        statistics = collect_bounded(
            scaling_statistics(train_df, self.numeric, self.exact_medians), "columns"
        )
        statistics.sort(key=lambda row: self.numeric.index(row.input_name))
        return [
            ModelInput(
                row.input_name, row.input_name, row.fill, row.mean, row.deviation
            )
            for row in statistics
        ]

    def _indicator_inputs(self, train_df: DataFrame) -> list[ModelInput]:
        if not self.categorical:
            return []
        values_df = summaries.unpivot_columns(train_df, self.categorical).dropna()
        category_counts = collect_bounded(
            values_df.groupBy("column_name", "value").count(),
            "categories",
            MAX_CATEGORIES,
        )
        inputs = []
        for column in self.categorical:
            counts = {
                int(value): count
                for name, value, count in sorted(category_counts)
                if name == column
            }
            mode = max(counts, key=counts.get, default=None)
            inputs += [
                ModelInput(f"{column}_{value}", column, float(mode), category=value)
                for value in counts
            ]
        return inputs


@dataclass(frozen=True)
class PreparedData:
    """Preprocessed accounts (id, split, inputs..., label) and the fitted preprocessor that produced them."""

    rows: DataFrame
    preprocessor: FittedPreprocessor

    def restricted_to(self, columns: Sequence[str]) -> "PreparedData":
        preprocessor = self.preprocessor.restricted_to(columns)
        return PreparedData(
            self.rows.select("id", "split", *preprocessor.input_names, "label"),
            preprocessor,
        )


def prepare(
    accounts_df: DataFrame,
    columns: Sequence[str],
    exact_medians: bool = True,
    split: SplitOptions = SplitOptions(),
) -> PreparedData:
    """Split the accounts, fit a preprocessor for ``columns`` on the train split only, and transform all splits."""
    df = with_split(accounts_df, *split)
    if set(columns) & set(FEATURES):
        # The features are reused several times. For large tables, recomputing them is cheaper than checkpointing.
        if has_few_input_splits(accounts_df):
            n_partitions = accounts_df.sparkSession.sparkContext.defaultParallelism
            df = storage.checkpoint(with_features(df.repartition(n_partitions)))
        else:
            df = with_features(df)
    preprocessor = Preprocessor(columns, exact_medians).fit(
        df.filter("split = 'train'")
    )
    return PreparedData(preprocessor.transform(df), preprocessor).restricted_to(columns)


def scaling_statistics(
    train_df: DataFrame, columns: Sequence[str], exact_medians: bool = True
) -> DataFrame:
    """Return (input_name, n, n_missing, fill, mean, deviation) for each column with non-null values.

    The mean and population standard deviation describe the imputed column. They are derived from the moments of the
    non-null values and the null count, which saves a scan. A constant column gets a standard deviation of 1.
    """
    if exact_medians:
        summary_df = summaries.summarize_columns(train_df, columns, summaries.MEDIAN)
    else:
        values_df = summaries.unpivot_columns(train_df, columns)
        summary_df = summaries.summarize_approximately(
            values_df, ["column_name"], summaries.MEDIAN
        )
    null_fraction = "n_missing / (n + n_missing)"
    imputed_sum_squares = f"squares + pow(median - mean, 2) * n * {null_fraction}"
    return summary_df.filter("n > 0").selectExpr(
        "column_name AS input_name",
        "n",
        "n_missing",
        "median AS fill",
        f"IF(minimum = maximum, minimum, mean + (median - mean) * {null_fraction}) AS mean",
        f"IF(minimum = maximum, 1D, sqrt(({imputed_sum_squares}) / (n + n_missing))) AS deviation",
    )


def input_vector(input_names: Sequence[str]) -> Column:
    """Assemble the given preprocessed columns into an array of doubles."""
    return expr(
        f"CAST(array({', '.join(f'`{name}`' for name in input_names)}) AS ARRAY<DOUBLE>)"
    )
