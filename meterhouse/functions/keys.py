"""Row hashes and surrogate keys. They are persisted, so their exact format must not change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import md5, unhex

from meterhouse.functions.fields import format_double_sql
from meterhouse.functions.quoting import literal, quoted

# Separator and null placeholder used for the trip ids in existing tables.
SURROGATE_SEPARATOR = "-"
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
# Suffix appended to each timestamp in the binary row hash of existing tables.
UTC_SUFFIX = "+00"


def row_hash_hex(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    separator: str = "",
    time_suffix: str = "",
) -> Column:
    """Return the hex MD5 of the concatenated ``columns``, treating nulls as empty strings.

    Without a separator, zones 1, 23 collide with zones 12, 3. Existing tables are keyed this
    way; pass a ``separator`` for tables that do not need to be compatible with them.
    """
    return md5(
        row_hash_input(rows, columns, separator=separator, time_suffix=time_suffix)
    )


def row_hash_input(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    separator: str = "",
    time_suffix: str = "",
) -> Column:
    """Return the string that :func:`row_hash_hex` hashes."""
    dtypes = {name.lower(): data_type for name, data_type in rows.dtypes}

    def to_string_sql(name: str) -> str:
        if dtypes[name.lower()] == "double":
            return format_double_sql(quoted(name))
        if dtypes[name.lower()] == "timestamp_ntz" and time_suffix:
            return f"concat(CAST({quoted(name)} AS string), {literal(time_suffix)})"
        return f"CAST({quoted(name)} AS string)"

    return _concat_with_null_placeholder(
        [to_string_sql(name) for name in columns], separator, null_text=""
    )


def row_hash_binary(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return the row hash as 16 bytes, with timestamps formatted as UTC."""
    return unhex(row_hash_hex(rows, columns, time_suffix=UTC_SUFFIX))


def surrogate_key(columns: Sequence[str]) -> Column:
    """Return a deterministic hex key for ``columns``, distinguishing nulls from empty strings."""
    string_exprs = [f"CAST({quoted(name)} AS string)" for name in columns]
    return md5(
        _concat_with_null_placeholder(string_exprs, SURROGATE_SEPARATOR, SURROGATE_NULL)
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a fast 64-bit hash for sketches and filters.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_args = (f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return F.expr(f"xxhash64({', '.join(hash_args)})")


def _concat_with_null_placeholder(
    string_exprs: Sequence[str], separator: str, null_text: str
) -> Column:
    parts = (f"coalesce({expr}, {literal(null_text)})" for expr in string_exprs)
    return F.expr(f"concat_ws({literal(separator)}, {', '.join(parts)})")
