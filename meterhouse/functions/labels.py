"""Human-readable labels for vendor codes, payment codes and zones."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterhouse.functions.quoting import literal

# Code-to-name lookups for the meter vendors and payment types in trip records.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown Vendor",
}
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def vendor_name_sql(vendor_id: str) -> str:
    """Map a vendor code to its name, or null if the code is unmapped."""
    return _decode_sql(vendor_id, VENDOR_NAMES)


def payment_type_name_sql(payment_type: str) -> str:
    """Map a payment type code to its name, or null if the code is unmapped."""
    return _decode_sql(payment_type, PAYMENT_TYPE_NAMES)


def zone_label(borough: str = "borough", zone: str = "zone") -> Column:
    """Return ``borough / zone``. Null parts become empty strings, so the label is never null."""
    return expr(f"concat(coalesce({borough}, ''), ' / ', coalesce({zone}, ''))")


def concat_true_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the order given."""
    name_exprs = (
        f"if({predicate}, {literal(name)}, NULL)"
        for name, predicate in conditions.items()
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def _decode_sql(code: str, names_by_code: Mapping[int, str]) -> str:
    when_clauses = (
        f"WHEN {value} THEN {literal(name)}" for value, name in names_by_code.items()
    )
    return f"CASE {code} {' '.join(when_clauses)} END"
