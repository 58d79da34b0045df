"""Validating and scoring applications. The malformed payloads here are made up for the tests."""

import pytest
from pyspark.sql.functions import col, lit

from riskloom.functions import decisions
from riskloom.operators import monitoring, scoring
from riskloom.plans.common import load_served_model
from riskloom.plans.serving import validate_form_messages
from riskloom.sizing import create_small_dataframe
from riskloom.sources.messages import parse_messages
from riskloom.sources.tables import read_table
from tests.helpers import collect_by_key, get_physical_plan, make_input_table

NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"X1": 1}]',
    "gateway timed out",
]
MALFORMED_PAYLOADS = [
    '{"X1": 1',
    '{"X1": 1,}',
    "{'X1': 1}",
    "{X1: 1}",
    '{"X1": 01}',
    '{"X1": NaN}',
    '{"X1": +1}',
    '{"X1": 1.}',
]
MALFORMED_UNUSED_FIELD_PAYLOADS = [
    '{"note": "a\nb"}',
    '{"note": "\\q"}',
    '{"note": [1,]}',
    '{"note": tru}',
    '{"X1": 1 /* c */}',
]
MALFORMED_VALUE_PAYLOADS = [
    '{"X1": "1\n"}',
    '{"X1": "\\q"}',
    '{"X1": "\\q, "X5": 1}',
    '{"X1": "\t}',
    '{"X1": [x]}',
]
TRAILING_CONTENT_PAYLOADS = [
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{}}",
    '{},{"_seal":"0"}]',
    '{"a":[{}',
]


@pytest.fixture(scope="module")
def model(spark, small_data):
    return load_served_model(spark, small_data)


def parse_payloads(spark, payloads):
    messages_df = make_input_table(
        spark, "form_messages", [{"payload": payload} for payload in payloads]
    )
    return collect_by_key(parse_messages(messages_df.repartition(2)), "payload")


def test_payload_must_be_a_single_strict_json_object(spark):
    payloads = (
        NON_OBJECT_PAYLOADS
        + MALFORMED_PAYLOADS
        + MALFORMED_UNUSED_FIELD_PAYLOADS
        + MALFORMED_VALUE_PAYLOADS
        + TRAILING_CONTENT_PAYLOADS
        + ["[" * 5000]
    )
    actual = {
        payload: row[3:7] for payload, row in parse_payloads(spark, payloads).items()
    }
    assert actual == dict.fromkeys(payloads, ("bad_payload", None, None, None))


def test_values_are_validated_in_field_order(spark):
    expected = {
        " {}\n": (None, None, None, None, None),
        '{"X1": " 1e3 ", "X5": 41.0, "threshold": 0.9, "X6": null}': (
            None,
            None,
            0.9,
            1000,
            41,
        ),
        '{"x1": "junk", "X2": [], "draft": {"X5": "junk"}, "\\u00585": "30"}': (
            None,
            None,
            None,
            None,
            30,
        ),
        '{"threshold": 5, "X12": true, "X5": 41.5}': (
            "bad_value",
            "X5",
            None,
            None,
            None,
        ),
        '{"X6": 2147483648}': ("bad_value", "X6", None, None, None),
        '{"X1": 1e400}': ("bad_value", "X1", None, None, None),
        '{"X1": [1]}': ("bad_value", "X1", None, None, None),
        '{"X1": ""}': ("bad_value", "X1", None, None, None),
        '{"threshold": "high"}': ("bad_value", "threshold", None, None, None),
        '{"X1": 5, "threshold": 0.09}': (
            "bad_threshold",
            "threshold",
            None,
            None,
            None,
        ),
    }
    assert {
        payload: row[3:8] for payload, row in parse_payloads(spark, expected).items()
    } == expected


def test_rejected_messages_are_deduplicated_and_quarantined_with_payload(
    spark, tmp_path
):
    records = [
        {"message_id": 1, "payload": "{}"},
        *[{"message_id": 2, "payload": '{"X5": "old"}'}] * 2,
    ]
    make_input_table(spark, "form_messages", records).write.parquet(
        str(tmp_path / "form_messages.parquet")
    )
    assert validate_form_messages(spark, str(tmp_path), str(tmp_path)).count() == 2
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert quarantined == [(2, None, '{"X5": "old"}', "bad_value", "X5")]


def test_band_and_policy_boundaries(spark):
    values_df = create_small_dataframe(
        spark, zip((0.2499, 0.25, 0.39, 0.4, 0.5, 0.6, 0.61, None)), "x double"
    )
    labelled_df = values_df.select(
        decisions.risk_band(col("x"), lit(0.5)), decisions.lending_policy(col("x"))
    )
    bands, policies = zip(*labelled_df.collect())
    assert bands == ("Low", "Medium", "Medium", "Medium", "High", "High", "High", None)
    assert policies == (*["Conservative"] * 3, None, None, None, "Aggressive", None)


def test_empty_form_uses_default_profile_and_bad_threshold_rejects_only_its_row(
    spark, model
):
    forms = [
        {},
        scoring.DEFAULT_PROFILE,
        {"threshold": 0.95},
        {"limit_bal": -1.0, "bill_amt1": -5.0},
    ]
    applications_df = make_input_table(
        spark,
        "applications",
        [{"application_id": n} | form for n, form in enumerate(forms)],
    )
    decisions_df = scoring.with_decisions(applications_df, model).select(
        "application_id", *scoring.DECISION_COLUMNS
    )
    actual = collect_by_key(decisions_df, "application_id")
    assert actual[0][1:] == actual[1][1:] and actual[0].threshold == 0.5
    assert actual[0].probability_text == f"{actual[0].probability:.2%}"
    assert actual[2][1:] == (0.95, None, None, None, None, "bad_threshold")
    assert 0 < actual[3].probability < 1


def test_scoring_avoids_shuffle_and_evaluates_trees_once(spark, small_data, model):
    plan = get_physical_plan(
        scoring.with_decisions(read_table(spark, small_data, "applications"), model)
    )
    assert (
        "Exchange" not in plan
        and plan.count("leaf_sum") == 1
        and "BatchEvalPython" not in plan
    )


def test_monitoring_reports_all_bands_for_empty_input(spark, model):
    applications_df = make_input_table(spark, "applications", [])
    accounts_df = make_input_table(spark, "card_accounts", [])
    assert [
        row[2:] for row in monitoring.band_shift(applications_df, model).collect()
    ] == [(0, None)] * 9
    outcomes_df = monitoring.band_outcomes(
        scoring.with_decisions(applications_df, model), accounts_df
    )
    assert [row[1:] for row in outcomes_df.collect()] == [(0, None, 0, 0, 0, None)] * 3
