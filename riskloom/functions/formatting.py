"""Number formatting for reports, using half-even (banker's) rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, lit


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number with a fixed number of decimal places, e.g. '0.0730'."""
    return bround(value, decimals).cast(f"decimal(18, {decimals})").cast("string")


def format_percent(percentage: Column, decimals: int) -> Column:
    """Format a percentage with a trailing percent sign, e.g. 7.2 as '7.20%'."""
    return concat(format_decimal(percentage, decimals), lit("%"))
