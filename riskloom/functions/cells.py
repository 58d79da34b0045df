"""SQL expression builders for validating and parsing spreadsheet cells stored as strings."""

from riskloom.schema import LONG_LABEL_HEADER, SHEET_CELLS

# A plain cast would also accept '1d', 'NaN' and hexadecimal floats. Possessive quantifiers prevent
# backtracking, so matching stays linear on long free-text cells.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

# Column titles that identify a descriptive header row.
_HEADER_ROW_TITLES = ("LIMIT_BAL", LONG_LABEL_HEADER)


def is_number(cell: str) -> str:
    """Return SQL that checks whether the cell is a finite decimal number, ignoring surrounding ASCII whitespace."""
    return f"({cell} RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast({cell} AS DOUBLE)) < double('inf'))"


def is_blank(cell: str) -> str:
    """Return SQL that checks whether the cell is null, empty or only ASCII whitespace."""
    return rf"({cell} IS NULL OR {cell} RLIKE r'\A\s*+\z')"


def to_number(cell: str, data_type: str = "double") -> str:
    """Return SQL that parses the cell as a double, int or bigint.

    Non-numeric and out-of-range values become null. Integer types truncate the fractional part.
    """
    double_expr = f"try_cast({cell} AS DOUBLE)"
    if data_type == "double":
        return f"CASE WHEN {is_number(cell)} THEN {double_expr} END"
    integer_expr = f"try_cast({double_expr} AS {data_type})"
    if data_type == "bigint":
        # Cast integer strings directly, because going through a double would round ids above 2^53.
        integer_expr = f"coalesce(try_cast({cell} AS BIGINT), IF(abs({double_expr}) < pow(2, 63), {integer_expr}, NULL))"
    return f"CASE WHEN {cell} RLIKE r'{_NUMBER_PATTERN}' THEN {integer_expr} END"


def is_header_row() -> str:
    """Return SQL that checks whether a sheet row is a descriptive header row. Never evaluates to null."""
    column_list = ", ".join(("id", *SHEET_CELLS))
    return (
        "("
        + " OR ".join(
            f"('{title}' IN ({column_list})) IS TRUE" for title in _HEADER_ROW_TITLES
        )
        + ")"
    )
