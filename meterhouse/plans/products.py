"""Jobs that process the product feed. The feed is parsed once and unusable responses are logged."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans import inputs
from meterhouse.reports.products import PRICE_KEYS, price_report
from meterhouse.sources import products


def scan_product_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON responses into one typed row per product."""
    feed = _read_product_feed(spark, data_dir, products.PRODUCT_KEYS)
    return products.extract_products(feed, products.typed_products)


def keep_product_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("brand", "price", "category"),
    default: str = products.MISSING_KEY_DEFAULT,
) -> DataFrame:
    """Select the given product keys, using the default for missing keys and preserving nulls."""
    select_keys = partial(products.keep_keys, keys=keys, default=default)
    return products.extract_products(
        _read_product_feed(spark, data_dir, keys), select_keys
    )


def product_price_report(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRICE_KEYS
) -> DataFrame:
    """Return the average product price per brand, highest first."""
    return price_report(inputs.dataset(spark, data_dir).read("product_responses"), keys)


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List responses that yielded no products, with the reason, so they can be refetched."""
    unusable_df = products.filter_unusable_responses(
        _read_product_feed(spark, data_dir, ["id"])
    )
    return unusable_df.select("response_id", "fetched_at", "http_status", "problem")


def _read_product_feed(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    return products.parse_responses(
        inputs.dataset(spark, data_dir).read("product_responses"), keys
    )
