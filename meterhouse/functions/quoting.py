"""Quote and escape identifiers, string literals and regex patterns for Spark SQL."""

from collections.abc import Iterable

# Spark substitutes ${name} with a config value before parsing, even inside quotes.
ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return f"'{text.translate(ESCAPES)}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Return ``values`` as a SQL array of string literals."""
    return f"array({', '.join(map(literal, values))})"


def full_match_sql(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regex, including any trailing newline."""
    anchored_pattern = rf"^(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"
