"""Helpers that render fitted parameters as SQL literals without loss of precision."""

from collections.abc import Iterable


def double(value: float) -> str:
    return f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> str:
    """Return SQL for an array of doubles.

    The values are encoded as a single string, which Spark analyses much faster than one expression per element.
    """
    values_csv = ",".join(repr(float(value)) for value in values)
    return f"CAST(array_remove(split('{values_csv}', ','), '') AS ARRAY<DOUBLE>)"
