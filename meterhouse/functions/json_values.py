"""Extract typed values from JSON parsed as ``variant``.

A plain cast would coerce the string ``"12"`` to a number. These expressions return null unless the
value has the requested JSON type.
"""

from meterhouse.functions.fields import format_double_sql


def is_json_sql(value: str, *type_names: str) -> str:
    """Check whether a variant's type starts with any given name, e.g. ``STRING`` or ``OBJECT``."""
    predicates = (
        f"startswith(schema_of_variant({value}), '{name}')" for name in type_names
    )
    return f"({' OR '.join(predicates)})"


def is_json_number_sql(value: str) -> str:
    """Check whether a variant has a numeric type."""
    return is_json_sql(value, "DECIMAL", "BIGINT", "DOUBLE")


def json_string_sql(value: str) -> str:
    """Return a JSON string's unescaped content."""
    return f"if({is_json_sql(value, 'STRING')}, CAST({value} AS string), NULL)"


def json_integer_sql(value: str) -> str:
    """Return a JSON integer that fits in 64 bits."""
    return f"if({is_json_sql(value, 'BIGINT')}, CAST({value} AS bigint), NULL)"


def json_number_sql(value: str) -> str:
    """Return a JSON number as a double."""
    return f"if({is_json_number_sql(value)}, CAST({value} AS double), NULL)"


def json_string_array_sql(value: str) -> str:
    """Return a JSON array if all of its elements are strings."""
    items = f"try_cast({value} AS array<variant>)"
    all_strings = f"forall({items}, item -> {is_json_sql('item', 'STRING')})"
    return f"if({all_strings}, CAST({value} AS array<string>), NULL)"


def json_text_sql(value: str) -> str:
    """Return a scalar as a string; numbers have no exponent or trailing fractional zeros."""
    number_text = (
        f"regexp_replace({format_double_sql(f'CAST({value} AS double)')}, '[.]0$', '')"
    )
    return f"if({is_json_sql(value, 'DOUBLE')}, {number_text}, CAST({value} AS string))"
