"""Parse the product feed: paginated JSON responses, each with an array of products.

Each body is parsed once in the JVM, and only the requested keys are extracted. Values stay
``variant``, which distinguishes a missing key from an explicit null and ``12`` from ``"12"``.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, sha2, try_parse_json

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.json_values import (
    is_json_sql,
    json_integer_sql,
    json_number_sql,
    json_string_sql,
    json_string_array_sql,
    json_text_sql,
)
from meterhouse.functions.quoting import literal, quoted

log = logging.getLogger(__name__)

MISSING_KEY_DEFAULT = "N/A"
PRODUCT_KEYS = ("id", "title", "brand", "category", "price", "stock", "tags")
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
PROBLEMS = ("bad_status", "not_json", "no_products")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses, one JSON document per file, using the response table's schema."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )


def parse_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``products``, projected to ``keys``, and a ``problem`` column for invalid responses.

    Spark's parser stops after the first JSON value. To detect trailing content, the body is
    wrapped in an array with its hash as a sentinel, since a body cannot contain its own hash.

    For duplicate object keys, the last value is kept. Spark only exposes this as a session
    setting, so this function enables it on the session.
    """
    responses.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, True)
    product_schema = f"struct<{', '.join(f'{quoted(key)}: variant' for key in keys)}>"
    wrapped_body_sql = (
        """if(http_status = 200, concat('[', body, ',"', end_mark, '"]'), NULL)"""
    )
    with_sentinel = responses.withColumn("end_mark", sha2("body", 256))
    parsed = with_sentinel.withColumn(
        "document", try_parse_json(expr(wrapped_body_sql))
    )
    is_valid_json_sql = (
        "(try_variant_get(document, '$[1]', 'string') = end_mark) IS TRUE"
    )
    products_sql = f"try_variant_get(document, '$[0].products', {literal(f'array<{product_schema}>')})"
    with_products = parsed.selectExpr(
        "*",
        f"{is_valid_json_sql} AS is_whole",
        f"if({is_valid_json_sql}, {products_sql}, NULL) AS products",
    )
    problem_sql = """CASE WHEN http_status != 200 THEN 'bad_status'
                      WHEN NOT is_whole THEN 'not_json'
                      WHEN products IS NULL THEN 'no_products' END"""
    return with_products.withColumn("problem", expr(problem_sql)).drop(
        "end_mark", "document", "is_whole"
    )


def filter_unusable_responses(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses with a non-null ``problem``.

    Uses ``explode`` because predicate pushdown would reparse the JSON for each filter reference.
    """
    return parsed.withColumn("problem", expr("explode(array_compact(array(problem)))"))


def extract_products(
    parsed: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, checkpoint the result, and log the counts of invalid responses.

    The result and the counts are computed in a single pass over the feed.
    """
    observation = Observation()
    observed_df = parsed.observe(
        observation, *(expr(f"count_if(problem = '{p}') AS {p}") for p in PROBLEMS)
    )
    checkpointed_df = checkpoint_to_storage(transform(observed_df))
    if problem_counts := {
        problem: count for problem, count in observation.get.items() if count
    }:
        log.warning("Skipped unusable responses: %s", problem_counts)
    return checkpointed_df


def unwrap_products(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per ``product``, with a 1-based ``position``."""
    return (
        parsed.selectExpr("*", "posexplode_outer(products) AS (place, product)")
        .filter("product IS NOT NULL")
        .withColumn("position", expr("place + 1"))
        .drop("products", "problem", "place")
    )


def typed_products(parsed: DataFrame) -> DataFrame:
    """Return one typed row per product; values of the wrong JSON type become null."""
    return unwrap_products(parsed).selectExpr(
        "response_id",
        "position",
        f"{json_integer_sql('product.id')} AS product_id",
        f"{json_string_sql('product.title')} AS title",
        f"{json_string_sql('product.brand')} AS brand",
        f"{json_string_sql('product.category')} AS category",
        f"{json_number_sql('product.price')} AS price",
        f"{json_integer_sql('product.stock')} AS stock",
        f"{json_string_array_sql('product.tags')} AS tags",
    )


def key_text_sql(key: str, default: str = MISSING_KEY_DEFAULT) -> str:
    """Build SQL to extract a product field as a string: ``default`` if missing, null if null.

    Variants sort object keys, so nested values are read from the raw body to preserve key order.
    """
    value_sql = f"product.{quoted(key)}"
    product_json_sql = (
        "get(from_json(body, 'products array<string>').products, position - 1)"
    )
    last_value_sql = f"from_json({product_json_sql}, {literal(f'{quoted(key)} string')}).{quoted(key)}"
    nested_json_sql = f"get_json_object({last_value_sql}, '$')"
    return f"""CASE WHEN {value_sql} IS NULL THEN {literal(default)}
                    WHEN {is_json_sql(value_sql, "OBJECT", "ARRAY")} THEN {nested_json_sql}
                    ELSE {json_text_sql(value_sql)} END"""


def keep_keys(
    parsed: DataFrame, keys: Sequence[str], default: str = MISSING_KEY_DEFAULT
) -> DataFrame:
    """Return one row per product with a string column per key, using :func:`key_text_sql`."""
    field_exprs = (f"{key_text_sql(key, default)} AS {quoted(key)}" for key in keys)
    return unwrap_products(parsed).selectExpr("response_id", "position", *field_exprs)
