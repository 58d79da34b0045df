"""DuckDB SQL equivalents of the queries in ``sheets``."""

from riskloom.plans.accounts_sql import features_sql, format_sql_list, pearson_sql
from riskloom.schema import FIELD_TYPES, FIELDS, SHEET_CELLS

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_ALL_CELLS = ("id", *SHEET_CELLS)


def parse_number_sql(cell: str) -> str:
    pattern = rf"^{_WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}$"
    value = f"TRY_CAST(regexp_extract({cell}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def typed_customers_sql(source: str, passthrough_columns: str) -> str:
    """Build a subquery selecting ``passthrough_columns`` (each followed by a comma) and the 25 typed columns."""
    types = {"id": "bigint"} | FIELD_TYPES | {"label": "int"}
    columns = ", ".join(
        f"{_cast_cell_sql('s.' + cell, types[name])} AS {name}"
        for cell, name in zip(_ALL_CELLS, types)
    )
    return f"(SELECT * FROM (SELECT {passthrough_columns} {columns} FROM {source} s) WHERE label IS NOT NULL)"


def _cast_cell_sql(cell: str, data_type: str) -> str:
    return (
        parse_number_sql(cell)
        if data_type == "double"
        else f"TRY_CAST(trunc({parse_number_sql(cell)}) AS {data_type})"
    )


def _cells(condition: str, cells: tuple[str, ...] = SHEET_CELLS) -> str:
    return f"""(
        SELECT file_name, x1, y, unnest({[cell.upper() for cell in cells]}) AS code, unnest([{format_sql_list(cells)}]) AS text
        FROM sheet_rows WHERE {condition}
    )"""


_IS_HEADER_ROW = f"list_has_any([{format_sql_list(_ALL_CELLS)}], ['LIMIT_BAL', 'default payment next month'])"
_IS_DATA_ROW = f"NOT {_IS_HEADER_ROW}"
_IS_BLANK = f"text IS NULL OR regexp_full_match(text, '{_WHITESPACE_PATTERN}')"

TYPED_CUSTOMERS = (
    f"SELECT * FROM {typed_customers_sql('sheet_rows', 'file_name, line_no,')}"
)

FEATURE_TABLE = f"SELECT * FROM {features_sql(typed_customers_sql('sheet_rows', ''))}"

LATEST_ACCOUNTS = f"""
    SELECT * EXCLUDE (delivered_at, file_name, line_no)
    FROM {typed_customers_sql("sheet_rows", "delivered_at, file_name, line_no,")} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
        AND label IN (0, 1)"""

COLUMN_DICTIONARY = f"""
    SELECT code, text AS sheet_name, count(DISTINCT file_name) AS n_files
    FROM {_cells(_IS_HEADER_ROW)} WHERE text IS NOT NULL GROUP BY ALL"""

OVERVIEW = f"""
    SELECT count(DISTINCT file_name) AS n_files, count(*) AS n_rows, {len(FIELDS) + 1} AS n_columns,
        EXISTS (FROM {_cells(_IS_DATA_ROW)} WHERE {_IS_BLANK}) AS any_missing,
        first([{format_sql_list(SHEET_CELLS)}] ORDER BY file_name, line_no) AS first_row
    FROM sheet_rows WHERE {_IS_DATA_ROW}"""

MISSING_AUDIT = f"""
    SELECT file_name, code, count(*) AS n_rows, count(*) FILTER ({_IS_BLANK}) AS n_empty,
        count({parse_number_sql("text")}) AS n_numeric, n_rows - n_empty - n_numeric AS n_unreadable
    FROM {_cells(_IS_DATA_ROW, _ALL_CELLS)} GROUP BY file_name, code"""

TEXT_SUMMARIES = f"""
    SELECT code, sum(copies)::BIGINT AS n, count(text) AS n_distinct,
        first(text ORDER BY copies DESC, text) AS top_value, max(copies) AS top_count
    FROM (SELECT code, text, count(text) AS copies FROM {_cells(_IS_DATA_ROW)} GROUP BY ALL) GROUP BY code"""

NUMERIC_PROFILE = f"""
    SELECT code, count(*) AS n_rows, count(*) - count(value) AS n_missing, avg(value) AS mean,
        stddev_samp(value) AS stddev, min(value) AS minimum, median(value) AS median, max(value) AS maximum,
        abs({pearson_sql("value", "label")}) AS label_corr, abs({pearson_sql("value", "limit_bal")}) AS limit_corr
    FROM (
        SELECT code, {parse_number_sql("text")} AS value, {parse_number_sql("y")} AS label, {parse_number_sql("x1")} AS limit_bal
        FROM {_cells(_IS_DATA_ROW)}
    ) GROUP BY code"""
