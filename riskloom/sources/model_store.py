"""Model and preprocessor persistence, using plain Parquet tables that any engine can read.

A store is a directory with the tables saved_models, saved_inputs, saved_weights and saved_nodes. It may hold many
models. Training saves each model to its own store, named by family and feature set. A nearest-neighbour
model also has saved_neighbors (its training rows) and saved_vote (its hyperparameters).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow.compute as pc
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from riskloom import storage
from riskloom.models.additive import AdditiveModel
from riskloom.models.knn import NeighborModel
from riskloom.models.trees import ensemble
from riskloom.models.trees.ensemble import TreeEnsemble
from riskloom.operators.importances import REPORTED_FAMILIES, feature_importances
from riskloom.operators.preprocessing import FittedPreprocessor, ModelInput
from riskloom.session import map_concurrently
from riskloom.sizing import collect_arrow, collect_bounded, create_small_dataframe
from riskloom.sources.tables import SCHEMAS, read_table

SERVED_MODEL = "leafwise_boosting_44"

# Sentinel category that marks a numeric input in saved_inputs.
_NUMERIC = -1

_NEIGHBORS_TABLE = "neighbors"
_KNN_PARAMS_SCHEMA = "n_neighbors int, p int, weights string"


@dataclass(frozen=True)
class SavedModel:
    """A classifier and the fitted preprocessor that produces its inputs."""

    family: str
    feature_set: int
    preprocessor: FittedPreprocessor
    classifier: AdditiveModel | NeighborModel

    @property
    def key(self) -> str:
        return model_key(self.family, self.feature_set)

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Preprocess and score rows that contain the unscaled fields and features."""
        return PipelineModel([self.preprocessor, self.classifier]).transform(
            features_df
        )


def model_key(family: str, feature_set: int) -> str:
    return f"{family}_{feature_set}"


def load_model(spark: SparkSession, folder: str, key: str | None = None) -> SavedModel:
    """Load the model with the given key, or the store's only model if no key is given."""
    models = load_models(spark, folder, key)
    if len(models) != 1:
        raise ValueError(
            f"expected one model {key or ''} in {folder}, found {len(models)}"
        )
    return models[0]


def load_models(
    spark: SparkSession, folder: str, key: str | None = None
) -> list[SavedModel]:
    """Load a store's models in key order, optionally filtered by ``key``."""

    def read_store_table(name: str) -> DataFrame:
        df = read_table(spark, folder, name)
        return (
            df.filter(col("model_key") == key)
            if key and "model_key" in df.columns
            else df
        )

    model_rows, input_rows, weight_rows = map_concurrently(
        spark,
        lambda name: collect_bounded(read_store_table(name), name),
        ("saved_models", "saved_inputs", "saved_weights"),
    )
    nodes = collect_arrow(
        read_store_table("saved_nodes"), "tree nodes", ensemble.MAX_NODES
    )

    def build_classifier(model_row: Row, input_names: list[str]) -> Model:
        if model_row.combine == _NEIGHBORS_TABLE:
            knn_params = (
                spark.read.schema(_KNN_PARAMS_SCHEMA)
                .parquet(f"{folder}/saved_vote.parquet")
                .first()
            )
            return NeighborModel(
                spark.read.parquet(f"{folder}/saved_neighbors.parquet"),
                input_names,
                *knn_params,
            )
        model_weights = {
            row.input_name: row.weight
            for row in weight_rows
            if row.model_key == model_row.model_key
        }
        ordered_weights = {
            name: model_weights[name]
            for name in sorted(model_weights, key=input_names.index)
        }
        model_nodes = nodes.filter(
            pc.field("model_key") == model_row.model_key
        ).drop_columns("model_key")
        trees = (
            TreeEnsemble.from_table(model_nodes, input_names)
            if len(model_nodes)
            else None
        )
        return AdditiveModel(
            input_names, model_row.combine, model_row.intercept, ordered_weights, trees
        )

    models = []
    for model_row in sorted(model_rows):
        preprocessor = _build_preprocessor(
            [row for row in input_rows if row.feature_set == model_row.feature_set]
        )
        models.append(
            SavedModel(
                model_row.model,
                model_row.feature_set,
                preprocessor,
                build_classifier(model_row, preprocessor.input_names),
            )
        )
    return models


def save_model(spark: SparkSession, model: SavedModel, models_dir: str) -> str:
    """Save the model, with feature importances if its family reports them, and return the store's path.

    The saved_models row is cleared first and written last, so an interrupted save never exposes a mix of two models.
    """
    folder = f"{models_dir}/{model.key}"
    tables = _tables(spark, model)
    metadata_df = tables.pop("saved_models")

    def write_store_table(name: str, df: DataFrame) -> DataFrame:
        return storage.write_table(df, f"{folder}/{name}.parquet")

    if is_saved(spark, folder):
        write_store_table("saved_models", metadata_df.limit(0))
    saved_tables = dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: write_store_table(name, tables[name]), tables
            ),
        )
    )
    if model.family in REPORTED_FAMILIES:
        write_store_table(
            "feature_importances",
            feature_importances(
                metadata_df, saved_tables["saved_inputs"], saved_tables["saved_nodes"]
            ),
        )
    write_store_table("saved_models", metadata_df)
    return folder


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a fully saved model."""
    is_committed = storage.is_complete(spark, f"{folder}/saved_models.parquet")
    return is_committed and not read_table(spark, folder, "saved_models").isEmpty()


def read_stores(spark: SparkSession, folders: Sequence[str], name: str) -> DataFrame:
    """Read one of the four model tables from each store and union the results."""
    return reduce(
        DataFrame.union, (read_table(spark, folder, name) for folder in folders)
    )


def load_preprocessor(
    spark: SparkSession, folder: str, feature_set: int
) -> FittedPreprocessor:
    inputs_df = read_table(spark, folder, "saved_inputs").filter(
        col("feature_set") == feature_set
    )
    return _build_preprocessor(collect_bounded(inputs_df, "model inputs"))


def preprocessor_to_dataframe(
    spark: SparkSession, preprocessor: FittedPreprocessor, feature_set: int
) -> DataFrame:
    """Serialize a preprocessor to a DataFrame with the saved_inputs schema."""
    rows = []
    for input_no, item in enumerate(preprocessor.inputs, 1):
        if item.category == _NUMERIC:
            raise ValueError(
                f"cannot save {item.name}: category {_NUMERIC} is reserved for numeric inputs"
            )
        category = _NUMERIC if item.category is None else item.category
        rows.append(
            (
                feature_set,
                input_no,
                item.name,
                item.source_column,
                category,
                item.fill_value,
                item.center,
                item.spread,
            )
        )
    return create_small_dataframe(spark, rows, SCHEMAS["saved_inputs"]).coalesce(1)


def _tables(spark: SparkSession, model: SavedModel) -> dict[str, DataFrame]:
    classifier = model.classifier
    identifiers = (model.key, model.family, model.feature_set)
    key_column = lit(model.key).alias("model_key")
    tables = {
        "saved_inputs": preprocessor_to_dataframe(
            spark, model.preprocessor, model.feature_set
        )
    }
    rows_by_table = {"saved_weights": [], "saved_nodes": []}
    if isinstance(classifier, NeighborModel):
        rows_by_table["saved_models"] = [(*identifiers, _NEIGHBORS_TABLE, 0.0)]
        knn_params = (classifier.n_neighbors, classifier.p, classifier.weights)
        tables |= {
            "saved_neighbors": classifier.known,
            "saved_vote": create_small_dataframe(
                spark, [knn_params], _KNN_PARAMS_SCHEMA
            ),
        }
    else:
        rows_by_table["saved_models"] = [
            (*identifiers, classifier.combine, classifier.intercept)
        ]
        rows_by_table["saved_weights"] = [
            (model.key, name, weight) for name, weight in classifier.weights.items()
        ]
        if classifier.trees is not None:
            nodes_df = spark.createDataFrame(
                classifier.trees.to_table(classifier.input_names)
            )
            tables["saved_nodes"] = nodes_df.select(key_column, "*")
    return {
        name: create_small_dataframe(spark, rows, SCHEMAS[name]).coalesce(1)
        for name, rows in rows_by_table.items()
    } | tables


def _build_preprocessor(input_rows: Sequence[Row]) -> FittedPreprocessor:
    def to_model_input(row: Row) -> ModelInput:
        category = None if row.category == _NUMERIC else row.category
        return ModelInput(
            row.input_name,
            row.source_column,
            row.fill_value,
            row.center,
            row.spread,
            category,
        )

    return FittedPreprocessor(
        [
            to_model_input(row)
            for row in sorted(input_rows, key=lambda row: row.input_no)
        ]
    )
