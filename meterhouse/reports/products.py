"""Price reports for the product feed."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from meterhouse.operators.exact_mean import exact_means
from meterhouse.operators.relational import sort_rows
from meterhouse.sources.products import extract_products, keep_keys, parse_responses

PRICE_KEYS = ("brand", "price")


def require_price_keys(keys: Collection[str]) -> None:
    """Raise ``ValueError`` if ``keys`` omits any key required by the price report."""
    if missing := [key for key in PRICE_KEYS if key not in keys]:
        raise ValueError(
            f"The price report needs these among the kept keys: {', '.join(missing)}"
        )


def avg_price_by_brand(products: DataFrame) -> DataFrame:
    """Return the average price per brand, rounded to two decimal places.

    ``products`` has the string columns ``brand`` and ``price``. Prices that are not plain numbers
    are ignored. The mean is exact at any input precision, so half a cent always rounds up.
    """
    require_price_keys(products.columns)
    return exact_means(products, "brand", "price", 2).withColumnRenamed(
        "mean", "avg_price"
    )


def price_report(responses: DataFrame, keys: Sequence[str] = PRICE_KEYS) -> DataFrame:
    """Return the feed's average price per brand, highest first. Only the averages are stored."""
    require_price_keys(keys)
    averages = extract_products(
        parse_responses(responses, keys),
        lambda parsed: avg_price_by_brand(keep_keys(parsed, keys)),
    )
    return sort_rows(averages, "avg_price", descending=True)
