"""Strict and lenient casts that behave the same with and without ANSI mode."""

from meterhouse.functions.fields import INTEGER_TYPES, parse_field_sql
from meterhouse.functions.quoting import literal
from meterhouse.services import AMOUNT_TYPE


def safe_cast_sql(value: str, source_type: str, data_type: str) -> str:
    """Cast ``value`` to ``data_type``, returning null if it cannot be converted.

    Strings must match the type's format. Fractional numbers cast to an integer type are rounded
    half to even.
    """
    if source_type == data_type:
        return value
    if source_type == "string":
        return parse_field_sql(value, data_type)
    if (source_type, data_type) == ("double", AMOUNT_TYPE):
        return _double_to_amount_sql(value)
    if data_type in INTEGER_TYPES and source_type not in INTEGER_TYPES:
        value = f"bround({value})"
    return f"try_cast({value} AS {data_type})"


def strict_cast_sql(value: str, source_type: str, data_type: str) -> str:
    """Cast like :func:`safe_cast_sql`, but fail the job if a value cannot be converted."""
    if source_type == data_type:
        return value
    error_sql = (
        f"raise_error({literal(f'A value of {value} does not fit {data_type}')})"
    )
    cast_sql = safe_cast_sql(value, source_type, data_type)
    return f"if({value} IS NULL, NULL, coalesce({cast_sql}, {error_sql}))"


def amount_sql(value: str) -> str:
    """Cast a double to a decimal amount with scale 3, rounding half away from zero."""
    return strict_cast_sql(value, "double", AMOUNT_TYPE)


def _double_to_amount_sql(value: str) -> str:
    """Cast a double to a decimal amount, using a fast path where possible.

    Spark casts a double to a decimal via a string, at ten times the cost of reading it. Casting an
    interval of that many seconds uses integer arithmetic and gives the same decimal for multiples
    of 0.001, which covers nearly every amount. Other values fall back to the regular cast.
    """
    can_use_fast_path = f"abs({value}) < 1e9 AND rint({value} * 1e3) / 1e3 = {value}"
    interval_cast_sql = f"CAST(INTERVAL '1' SECOND * {value} AS {AMOUNT_TYPE})"
    return f"if({can_use_fast_path}, {interval_cast_sql}, try_cast({value} AS {AMOUNT_TYPE}))"
