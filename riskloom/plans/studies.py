"""What-if studies: split sensitivity, alternative scorecard objectives, and retraining on the delivered sheets."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, create_map, explode, expr, lit

from riskloom import storage
from riskloom.functions import confusion
from riskloom.models.development import DevelopmentSet, Learner
from riskloom.models.logistic import LogisticRegression
from riskloom.models.scorecard import SETTINGS, Scorecard
from riskloom.models.trees.bagging import DecisionTree, RandomForest
from riskloom.models.trees.boosting import (
    GradientBoosting,
    LeafwiseBoosting,
    RegularizedBoosting,
)
from riskloom.operators import metrics, scoring
from riskloom.operators.preprocessing import prepare
from riskloom.operators.splitting import (
    SplitOptions,
    development_rows,
    holdout_rows,
    with_split,
)
from riskloom.plans import common, evaluation
from riskloom.plans.sheets import accounts_from_sheets
from riskloom.schema import FEATURE_SETS
from riskloom.session import map_concurrently
from riskloom.sizing import collect_bounded, create_small_dataframe
from riskloom.sources import model_store
from riskloom.sources.model_store import SavedModel
from riskloom.sources.prepared import load_prepared, save_prepared
from riskloom.sources.tables import read_accounts
from riskloom.tuning import scorecards

REFRESHED_FAMILIES = (
    LogisticRegression,
    DecisionTree,
    RandomForest,
    GradientBoosting,
    RegularizedBoosting,
    LeafwiseBoosting,
)

# Scorecard search space with thresholds half a standard deviation apart: 308,700 combinations.
COARSE_SEARCH_SPACE = scorecards.SPACE | {
    "x6_t": (-1.0, -0.5, 0.0, 0.5, 1.0),
    "x1_t": (-1.5, -1.0, -0.5, 0.0, 0.5, 1.0),
    "x18_t": (-0.5, 0.0, 0.5, 1.0, 1.5, 2.0),
}


def split_sensitivity_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shares: Sequence[tuple[int, int]] = ((15, 15), (10, 50), (5, 75)),
    seeds: Sequence[int] = (42, 43, 44),
    label_column: str = "label",
) -> DataFrame:
    """Split, preprocess and fit logistic regression for each seed and each pair of validation and test percentages.

    This shows how holdout performance depends on training set size and on random variation. Each run saves its
    prepared data, model and options under ``splits``.
    """
    accounts = read_accounts(spark, data_dir, label_column)
    feature_set = max(FEATURE_SETS)
    folder = common.resolve_output_folder(spark, output_dir)

    def fit_and_score(options: SplitOptions) -> DataFrame:
        run_dir = f"{folder}/splits/seed_{options.seed}_val_{options.val_percent}_test_{options.test_percent}"
        save_prepared(
            prepare(accounts, FEATURE_SETS[feature_set], split=options),
            f"{run_dir}/prepared",
            feature_set,
        )
        prepared = load_prepared(spark, f"{run_dir}/prepared", feature_set)
        learner = LogisticRegression(DevelopmentSet(prepared, with_folds=False))
        model = SavedModel(
            learner.family, feature_set, prepared.preprocessor, learner.fit()
        )
        model_store.save_model(spark, model, f"{run_dir}/models")
        schema = "val_pct int, test_pct int, seed int, label_column string"
        storage.write_table(
            create_small_dataframe(spark, [(*options, label_column)], schema),
            f"{run_dir}/options",
        )

        # Log odds give the same ranking as probabilities but avoid ties from rounding near 0 or 1.
        run_columns = (
            lit(value).alias(name)
            for name, value in zip(("val_pct", "test_pct", "seed"), options)
        )
        return prepared.rows.select(
            *run_columns, "split", "label", model.classifier.raw_score().alias("score")
        )

    split_options = [
        SplitOptions(*percentages, seed) for seed in seeds for percentages in shares
    ]
    scores = storage.checkpoint(
        reduce(DataFrame.union, map_concurrently(spark, fit_and_score, split_options))
    )
    keys = ["seed", "val_pct", "test_pct"]
    sizes = scores.groupBy(*keys).agg(
        *(expr(f"count_if(split = '{s}') AS n_{s}") for s in ("train", "val", "test"))
    )
    counts = scores.groupBy(*keys, expr("split = 'test' AS is_test"), "score").agg(
        *metrics.class_counts()
    )
    auc_metrics = (
        metrics.threshold_table(counts, [*keys, "is_test"])
        .groupBy(*keys, "is_test")
        .agg(metrics.roc_auc(), metrics.average_precision())
        .groupBy(*keys)
        .agg(
            expr("max(roc_auc) FILTER (WHERE NOT is_test) AS development_roc_auc"),
            *(
                expr(f"max({metric}) FILTER (WHERE is_test) AS test_{metric}")
                for metric in ("roc_auc", "pr_auc")
            ),
        )
    )
    split_ratio_window = Window.partitionBy("val_pct", "test_pct")
    return sizes.join(auc_metrics, keys).withColumn(
        "mean_test_roc_auc", avg("test_roc_auc").over(split_ratio_window)
    )


def scorecard_objective_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    space: Mapping[str, Sequence] = COARSE_SEARCH_SPACE,
    n_draws: int | None = None,
    outer_folds: int = 4,
    inner_folds: int = 2,
    objectives: Sequence[str] = ("accuracy", "f1"),
) -> DataFrame:
    """Select scorecards by nested cross-validation for each objective, and evaluate them on the test split.

    Without ``n_draws``, every fold runs a full grid search, breaking ties in favour of the values listed first.
    For each objective, the configuration selected by the most folds is saved in ``scorecards/<objective>``.
    """
    folder = common.resolve_output_folder(spark, output_dir)
    prepared = common.prepared_accounts(spark, data_dir, 3)
    candidates = scorecards.draw_cards(spark, n_draws, space, outer_folds)
    by_objective = create_map(
        *(
            col
            for name in objectives
            for col in (lit(name), confusion.metric_column(name))
        )
    )
    scores = (
        scorecards.fold_confusions(
            development_rows(prepared.rows), candidates, outer_folds, inner_folds
        )
        .select(
            "outer_fold",
            "part",
            "card_id",
            explode(by_objective).alias("objective", "score"),
        )
        .groupBy("objective", "outer_fold", "card_id")
        .agg(
            expr(f"sum(IF(part > 0, score, 0)) / {inner_folds} AS inner_score"),
            expr("sum(IF(part > 0, 0, score)) AS outer_score"),
        )
    )
    best_per_fold = scorecards.fold_winners(scores, ["objective"]).join(
        candidates.drop("outer_fold"), "card_id"
    )
    votes = storage.checkpoint(scorecards.with_votes(best_per_fold, ["objective"]))

    for objective, *settings in collect_bounded(
        votes.filter("is_final").select("objective", *SETTINGS), "objectives"
    ):
        classifier = Scorecard(*settings).as_model(prepared.preprocessor.input_names)
        model = SavedModel("scorecard", 3, prepared.preprocessor, classifier)
        model_store.save_model(spark, model, f"{folder}/scorecards/{objective}")

    test_confusion = scorecards.confusion_by_card(
        holdout_rows(prepared.rows), votes.select("card_id", *SETTINGS).distinct()
    )
    return votes.join(test_confusion, "card_id", "left").select(
        *(
            "objective",
            "outer_fold",
            *SETTINGS,
            "inner_score",
            "outer_score",
            "is_final",
        ),
        confusion.accuracy().alias("test_accuracy"),
        confusion.f1().alias("test_f1"),
    )


def refresh_models_from_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: int = 44,
    stages: Iterable[str] = common.STAGES,
    families: Sequence[type[Learner]] = REFRESHED_FAMILIES,
) -> DataFrame:
    """Train one feature set's models on the delivered sheets, and compare them with that set's saved models.

    Both are scored on the same test accounts. New models and their results are written to ``new``, and saved model
    results to ``saved``. Returns one row per saved model and metric, or the new models if evaluation is skipped.
    """
    stages = common.validate_stages(stages)
    folder = common.resolve_output_folder(spark, output_dir)
    saved_models = evaluation.load_saved_models(spark, data_dir, feature_set)
    accounts_dir = f"{folder}/new/set_{feature_set}"
    stores = [
        f"{folder}/new/models/{model_store.model_key(learner_cls.family, feature_set)}"
        for learner_cls in families
    ]
    if "train" in stages or not storage.is_complete(
        spark, f"{accounts_dir}/from_sheets/card_accounts.parquet"
    ):
        accounts_from_sheets(spark, data_dir, accounts_dir)
    accounts = read_accounts(spark, f"{accounts_dir}/from_sheets")

    if "train" in stages:
        save_prepared(
            prepare(accounts, FEATURE_SETS[feature_set]),
            f"{folder}/new/prepared",
            feature_set,
        )
        data = DevelopmentSet(
            load_prepared(spark, f"{folder}/new/prepared", feature_set),
            with_folds=False,
        )

        def train(learner_cls: type[Learner]) -> None:
            model = SavedModel(
                learner_cls.family,
                feature_set,
                data.preprocessor,
                learner_cls(data).fit(),
            )
            model_store.save_model(spark, model, f"{folder}/new/models")

        map_concurrently(spark, train, families)
    if "evaluate" not in stages:
        return model_store.read_stores(spark, stores, "saved_models")

    holdout = holdout_rows(with_split(accounts))

    def evaluate(
        name: str, models: Sequence[SavedModel], model_stores: Sequence[str]
    ) -> DataFrame:
        results_dir = f"{folder}/{name}"
        scores = evaluation.write_predictions(
            scoring.score_accounts(holdout, models), [feature_set], results_dir
        )
        comparison = evaluation.write_comparison(scores, model_stores, results_dir)
        return comparison.unpivot(
            [*metrics.MODEL_KEYS, "n", "n_defaults"],
            [*metrics.METRICS],
            "metric",
            f"{name}_score",
        )

    saved_metrics = evaluate("saved", saved_models, [data_dir])
    new_metrics = saved_metrics.limit(0).withColumnRenamed("saved_score", "new_score")
    if stores := [store for store in stores if model_store.is_saved(spark, store)]:
        new_metrics = evaluate(
            "new",
            map_concurrently(spark, partial(model_store.load_model, spark), stores),
            stores,
        )
    return saved_metrics.join(
        new_metrics, [*metrics.MODEL_KEYS, "metric", "n", "n_defaults"], "left"
    )
