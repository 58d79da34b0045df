"""Review reports for the served model: decision reason codes and metrics by demographic segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    row_number,
    when,
)

from riskloom.functions import decisions
from riskloom.operators import metrics, scoring
from riskloom.operators.scoring import DEFAULT_PROFILE
from riskloom.schema import DEMOGRAPHIC_COLUMNS, INPUTS
from riskloom.sources.model_store import SavedModel

_EFFECT_DECIMALS = 9


def decision_reasons(
    applications: DataFrame, model: SavedModel, n_reasons: int = 3
) -> DataFrame:
    """Return the top ``n_reasons`` inputs that increase the log odds of each Medium or High risk application.

    An input's effect is the drop in log odds when only that input is reset to the form's default and all
    features are recomputed.
    """

    def probability(log_odds_column: str):
        return model.classifier.outputs(col(log_odds_column))["probability"]

    def risk_band(log_odds_column: str):
        return decisions.risk_band(probability(log_odds_column), col("threshold"))

    filled = scoring.fill_defaults(scoring.filter_scorable(applications)).select(
        "application_id", "threshold", *INPUTS
    )
    scored = scoring.with_log_odds(filled, model)

    # An input equal to its default has no effect, so only non-default inputs are rescored.
    non_default_values = array(
        *(
            nullif(col(name), lit(DEFAULT_PROFILE[name])).cast("double")
            for name in INPUTS
        )
    )
    candidates = posexplode(
        when(risk_band("log_odds") != "Low", non_default_values)
    ).alias("input_no", "input_value")
    reset_columns = {
        name: when(col("input_no") != index, col(name))
        for index, name in enumerate(INPUTS)
    }
    counterfactuals = (
        scored.select("*", candidates)
        .filter("input_value IS NOT NULL")
        .withColumns(reset_columns)
    )
    rescored = scoring.with_log_odds(counterfactuals, model, "log_odds_at_default")

    # Keep the window sort small: rank only inputs that increase risk, and add derived columns afterwards.
    # Filter with explode, since Spark would push a plain predicate below the scoring and evaluate the trees twice.
    effect = col("log_odds") - col("log_odds_at_default")
    rounded_effect = explode(
        when(effect > 0, array(F.round(effect, _EFFECT_DECIMALS)))
    ).alias("strength")
    reasons = rescored.select(
        "application_id",
        "threshold",
        "log_odds",
        "input_no",
        "input_value",
        "log_odds_at_default",
        rounded_effect,
    ).filter("strength > 0")

    rank_window = Window.partitionBy("application_id").orderBy(
        desc("strength"), "input_no"
    )
    ranked = reasons.withColumn("reason_rank", row_number().over(rank_window))
    return ranked.filter(col("reason_rank") <= n_reasons).select(
        "application_id",
        "reason_rank",
        probability("log_odds").alias("probability"),
        risk_band("log_odds").alias("risk_band"),
        get(lit(list(INPUTS)), "input_no").alias("input_name"),
        "input_value",
        effect.alias("effect"),
        probability("log_odds_at_default").alias("probability_at_default"),
        risk_band("log_odds_at_default").alias("band_at_default"),
    )


def segment_review(scored_accounts: DataFrame) -> DataFrame:
    """Compute risk band counts, exposure and error rates per demographic segment.

    The input must have probability and risk_band columns. Returns one row per code of each demographic field,
    including 'missing', plus an 'all' row covering every account.
    """
    stack_args = "".join(
        f", '{name}', coalesce(string({name}), 'missing')"
        for name in DEMOGRAPHIC_COLUMNS
    )
    segmented = scored_accounts.selectExpr(
        f"stack({len(DEMOGRAPHIC_COLUMNS) + 1}, 'all', 'all'{stack_args}) AS (field, segment)",
        "int(risk_band = 'High') AS prediction",
        *("label", "probability", "risk_band", "bill_amt1"),
    )
    keys = ["field", "segment"]
    segment_stats = segmented.groupBy(*keys).agg(
        count("*").alias("n"),
        expr("count_if(label = 1) AS n_defaults"),
        *(
            expr(f"count_if(risk_band = '{band}') AS n_{band.lower()}")
            for band in reversed(decisions.RISK_BANDS)
        ),
        avg("probability").alias("mean_probability"),
        expr("sum(prediction * greatest(bill_amt1, 0)) AS high_exposure"),
        expr("avg(prediction) FILTER (WHERE label = 1) AS recall"),
        expr("avg(prediction) FILTER (WHERE label = 0) AS false_alarm_rate"),
    )
    return segment_stats.join(
        metrics.metrics_table(segmented, keys).select(*keys, "roc_auc"), keys
    )
