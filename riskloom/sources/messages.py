"""Parsing of raw form submissions: JSON objects with a threshold and the inputs keyed by column code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, md5, when

from riskloom.functions import cells
from riskloom.functions.decisions import is_invalid_threshold
from riskloom.schema import COLUMN_CODES, FIELD_TYPES, INPUTS

# Maps column names to JSON keys. The first invalid field in this order is the one reported.
_PAYLOAD_KEYS = {name: COLUMN_CODES[name] for name in INPUTS} | {
    "threshold": "threshold"
}
_PAYLOAD_TYPES = {"threshold": "double"} | {name: FIELD_TYPES[name] for name in INPUTS}


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse the payload column and append error, bad_field, threshold and the 20 typed inputs.

    The error is 'bad_payload' for anything but one well-formed JSON object, 'bad_value' for a value that
    is not a number of the field's type, and 'bad_threshold' for an out-of-range threshold. A rejected message
    has null inputs and never fails the job. Missing keys and JSON nulls stay null.
    """
    raw_fields_df = _with_parsed_payload(messages_df).selectExpr(
        "*",
        *(
            f"try_variant_get(_form, '$.{key}', 'string') AS _{key}"
            for key in _PAYLOAD_KEYS.values()
        ),
    )
    numeric_df = raw_fields_df.selectExpr(
        "*",
        *(
            f"{cells.to_number('_' + key)} AS {name}"
            for name, key in _PAYLOAD_KEYS.items()
        ),
    )
    invalid_field_cases = " ".join(
        f"WHEN {_is_invalid_field_sql(name)} THEN '{key}'"
        for name, key in _PAYLOAD_KEYS.items()
    )
    bad_threshold = is_invalid_threshold(col("threshold"))
    validated_df = numeric_df.selectExpr(
        "*", f"CASE {invalid_field_cases} END AS _fault"
    ).withColumns(
        {
            "error": when(isnull("_form"), "bad_payload")
            .when(isnotnull("_fault"), "bad_value")
            .when(bad_threshold, "bad_threshold"),
            "bad_field": coalesce("_fault", when(bad_threshold, "threshold")),
        }
    )
    cast_exprs = (
        f"IF(error IS NULL, try_cast({name} AS {data_type}), NULL) AS {name}"
        for name, data_type in _PAYLOAD_TYPES.items()
    )
    return validated_df.selectExpr(
        *(f"`{name}`" for name in messages_df.columns),
        "error",
        "bad_field",
        *cast_exprs,
    )


def _with_parsed_payload(messages_df: DataFrame) -> DataFrame:
    """Add _form, the payload as a variant; null unless the payload is exactly one JSON object.

    Unlike ``from_json``, the variant parser is strict about syntax, but it ignores content after the first value.
    To detect trailing content, the payload is wrapped in an array with its own hash as a sentinel second element.
    The parser reaches the sentinel only if nothing follows the object, and a payload cannot forge its own hash.
    """
    wrapped_df = messages_df.withColumn("_seal", md5("payload")).selectExpr(
        "*", """try_parse_json('[' || payload || ',"' || _seal || '"]') AS _sealed"""
    )
    is_object = r"try_variant_get(_sealed, '$[1]', 'string') = _seal AND payload RLIKE r'\A\s*+\{'"
    return wrapped_df.selectExpr(
        "*", f"IF({is_object}, variant_get(_sealed, '$[0]'), NULL) AS _form"
    )


def _is_invalid_field_sql(name: str) -> str:
    is_valid = (
        f"{name} = try_cast({name} AS INT)"
        if _PAYLOAD_TYPES[name] == "int"
        else f"{name} IS NOT NULL"
    )
    return f"_{_PAYLOAD_KEYS[name]} IS NOT NULL AND ({is_valid}) IS NOT TRUE"
