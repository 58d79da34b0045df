"""Split and preprocess the accounts for modelling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from riskloom.functions.features import with_features
from riskloom.operators import preprocessing, splitting
from riskloom.plans import common
from riskloom.schema import CATEGORICAL_COLUMNS, DEMOGRAPHIC_COLUMNS, FEATURE_SETS
from riskloom.session import map_concurrently
from riskloom.sizing import create_small_dataframe, spread
from riskloom.sources.prepared import load_prepared, record_source, save_prepared
from riskloom.sources.tables import read_accounts

logger = logging.getLogger(__name__)

_FULL_SET = max(FEATURE_SETS)
_NUMERIC_INPUTS = tuple(
    name for name in FEATURE_SETS[_FULL_SET] if name not in CATEGORICAL_COLUMNS
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to train, validation or test using a deterministic, stratified 70/15/15 split."""
    return _split_accounts(spark, data_dir).select("id", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign development accounts to nested CV folds: five outer folds, plus outer fold 0 for the final search."""
    folds_df = splitting.assign_folds(
        splitting.development_rows(_split_accounts(spark, data_dir))
    )
    return folds_df.select(
        "id", "label", posexplode("folds").alias("outer_fold", "part")
    ).selectExpr(
        "id",
        "outer_fold",
        "label",
        f"part = {splitting.HOLDOUT_FOLD} AS held_out",
        f"nullif(int(part), {splitting.HOLDOUT_FOLD}) AS inner_fold",
    )


def development_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the development accounts with weights that correct for class imbalance."""
    development_df = splitting.development_rows(_split_accounts(spark, data_dir))
    return splitting.with_class_weights(development_df.select("id", "label"))


def preprocessor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered model inputs of the full feature set, with statistics fitted on the train split."""
    rows = []
    for input_no, model_input in enumerate(
        common.prepared_accounts(spark, data_dir, _FULL_SET).preprocessor.inputs, 1
    ):
        if model_input.category is None:
            rows.append(
                (
                    input_no,
                    model_input.name,
                    "numeric",
                    model_input.fill_value,
                    model_input.center,
                    model_input.spread,
                )
            )
        else:
            rows.append(
                (
                    input_no,
                    model_input.name,
                    "categorical",
                    model_input.fill_value,
                    None,
                    None,
                )
            )
    schema = "input_no int, input_name string, role string, fill double, mean double, deviation double"
    return create_small_dataframe(spark, rows, schema)


def preprocessor_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling statistics for the numeric inputs in a single scan, using approximate medians."""
    train_df = with_features(
        spread(_split_accounts(spark, data_dir).filter("split = 'train'"))
    )
    return preprocessing.scaling_statistics(
        train_df, _NUMERIC_INPUTS, exact_medians=False
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and one-hot encode the demographic columns using the categories in the train split."""
    accounts_df = _split_accounts(spark, data_dir)
    encoder = preprocessing.Preprocessor(DEMOGRAPHIC_COLUMNS).fit(
        accounts_df.filter("split = 'train'")
    )
    logger.info("encoded elements: %s", ", ".join(encoder.input_names))
    modes = {
        model_input.source_column: int(model_input.fill_value)
        for model_input in encoder.inputs
    }
    return accounts_df.selectExpr(
        "id",
        "split",
        *(
            f"coalesce({name}, {modes.get(name, 'NULL')}) AS {name}"
            for name in DEMOGRAPHIC_COLUMNS
        ),
        f"CAST({encoder.vector_sql(DEMOGRAPHIC_COLUMNS)} AS ARRAY<INT>) AS encoded",
    )


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    val_percent: int = 15,
    test_percent: int = 15,
    seed: int = splitting.SEED,
    label_column: str = "label",
) -> DataFrame:
    """Write the prepared splits and the preprocessor for every feature set under ``prepared``.

    Training jobs with the same ``output_dir`` use these splits. Returns the full feature set, read back from storage.
    Inputs missing from the fitted preprocessor, such as a category unseen in the train split, are returned as null.
    """
    folder = f"{common.resolve_output_folder(spark, output_dir)}/prepared"
    accounts_df = read_accounts(spark, data_dir, label_column)
    split_options = splitting.SplitOptions(val_percent, test_percent, seed)
    save_prepared(
        preprocessing.prepare(
            accounts_df, FEATURE_SETS[_FULL_SET], split=split_options
        ),
        folder,
        _FULL_SET,
    )

    # Project the smaller feature sets from the saved full set to avoid recomputing the splits and features.
    full_dataset = load_prepared(spark, folder, _FULL_SET)
    subsets = {
        feature_set: full_dataset.restricted_to(columns)
        for feature_set, columns in FEATURE_SETS.items()
        if feature_set != _FULL_SET
    }
    map_concurrently(
        spark,
        lambda feature_set: save_prepared(subsets[feature_set], folder, feature_set),
        subsets,
    )
    record_source(accounts_df, label_column, folder)

    expected_inputs = (*_NUMERIC_INPUTS, "ever_severe_delq_0", "ever_severe_delq_1")
    fitted_inputs = full_dataset.preprocessor.input_names
    input_exprs = (
        name if name in fitted_inputs else f"double(NULL) AS {name}"
        for name in expected_inputs
    )
    return full_dataset.rows.selectExpr("id", "split", *input_exprs, "label")


def _split_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.with_split(read_accounts(spark, data_dir))
