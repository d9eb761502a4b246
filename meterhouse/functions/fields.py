"""Parse and format field values in the formats used by trip files.

Spark's built-in casts accept far more than the file format allows (padding, exponents, ``NaN``, a
date without a time), so each field's format is validated before it is cast.
"""

from meterhouse.functions.quoting import full_match_sql

NUMBER_PATTERN = "-?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)"
# Written out in full: Java matches these several times faster than ranges and {n} quantifiers.
TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
NUMBER_CHARACTERS = "[-.0123456789]+"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def parse_field_sql(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range.

    Timestamps must be a valid ``YYYY-MM-DD HH:MM:SS``. Numbers must match :data:`NUMBER_PATTERN`,
    which covers every string of digits, decimal points and minus signs that a cast accepts.
    Integers may have a fractional part only if it is all zeros.
    """
    if data_type == "string":
        return text
    cast_sql = f"try_cast({text} AS {data_type})"
    is_valid = full_match_sql(text, NUMBER_CHARACTERS)
    if data_type == "timestamp_ntz":
        is_valid = f"{full_match_sql(text, TIMESTAMP_PATTERN)} AND {text} >= '0001'"
    elif data_type in INTEGER_TYPES:
        via_decimal_sql = f"try_cast(try_cast({text} AS decimal(19,0)) AS {data_type})"
        cast_sql = f"""CASE WHEN NOT contains({text}, '.') THEN {cast_sql}
                         WHEN endswith(rtrim('0', {text}), '.') THEN {via_decimal_sql} END"""
    elif data_type == "double":
        # Only a number of more than 308 digits can overflow to infinity.
        is_valid += (
            f" AND (octet_length({text}) <= 308 OR abs({cast_sql}) < double('inf'))"
        )
    elif not data_type.startswith("decimal"):
        raise ValueError(f"Fields cannot be read as {data_type}")
    return f"if({is_valid}, {cast_sql}, NULL)"


def format_double_sql(value: str) -> str:
    """Format a double as its shortest string with at least one decimal place and no exponent.

    Spark already does this from 0.001 up to ten million. Outside that range it uses scientific
    notation (``1.25E7``), which is expanded here by shifting the decimal point.
    """
    text = f"CAST({value} AS string)"
    digits = f"rtrim('0', translate(substring_index({text}, 'E', 1), '-.', ''))"
    exponent = f"CAST(substring_index({text}, 'E', -1) AS int)"
    small_text = f"concat('0.', repeat('0', -{exponent} - 1), {digits})"
    padded_digits = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    large_text = f"overlay({padded_digits}, '.', {exponent} + 2, 0)"
    expanded_text = f"concat(if({value} < 0, '-', ''), if(abs({value}) < 1, {small_text}, {large_text}))"
    is_plain_notation = f"{value} = 0 OR abs({value}) >= 1e-3 AND abs({value}) < 1e7"
    return f"if({is_plain_notation} OR abs({value}) >= double('inf'), {text}, {expanded_text})"
