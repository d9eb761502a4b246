"""Maintain each product's latest brand and price from a stream of responses.

A batch can update products anywhere in the catalog, so partitioning cannot avoid a full rewrite.
The catalog therefore uses merge-on-read: each batch writes only its own changes, readers merge
them with the base table, and they are periodically compacted. Spark's state store is not used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from meterhouse import folders
from meterhouse.functions.json_values import (
    json_integer_sql,
    json_number_sql,
    json_string_sql,
)
from meterhouse.operators.dedup import dedup_by_order
from meterhouse.operators.relational import filter_not_null
from meterhouse.sources.products import (
    MISSING_KEY_DEFAULT,
    parse_responses,
    unwrap_products,
)
from meterhouse.streaming.running import start_stream
from meterhouse.tables import Table, Warehouse

RECENCY = ("fetched_at", "response_id", "position")


@dataclass(frozen=True)
class ProductCatalog:
    """A merge-on-read view of the ``product_catalog`` and ``product_catalog_changes`` tables.

    Changes are compacted once they span ``min_batches`` batches and are at least as large as the
    base table. This caps the total data rewritten at twice the data ingested.
    """

    warehouse: Warehouse
    min_batches: int = 8

    @property
    def settled(self) -> Table:
        return self.warehouse.table("product_catalog")

    @property
    def changes(self) -> Table:
        return self.warehouse.table("product_catalog_changes", ["batch_id"])

    def read(self) -> DataFrame:
        """Return the latest record for each product and the number of times it was seen."""
        return self._merged().select(
            "product_id", "brand", "price", "fetched_at", "times_seen"
        )

    def track(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        """Idempotently upsert each micro-batch from a stream of responses."""
        products = unwrap_products(parse_responses(responses, ["id", "brand", "price"]))
        updates = products.selectExpr(
            f"{json_integer_sql('product.id')} AS product_id",
            f"if(product.brand IS NULL, '{MISSING_KEY_DEFAULT}', {json_string_sql('product.brand')}) AS brand",
            f"{json_number_sql('product.price')} AS price",
            *RECENCY,
            "1L AS times_seen",
        )
        updates = filter_not_null(updates, "product_id")
        for table in (self.settled, self.changes):
            table.ensure(_with_batch_id(_latest_per_product(updates), 0).schema)
        return start_stream(updates, self.settled, self._upsert, every)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        changes = self.changes
        changes.replace_partitions(
            _with_batch_id(_latest_per_product(updates), batch_id), clustered=False
        )
        pending_bytes, base_bytes = (
            folders.total_size(spark, t.location) for t in (changes, self.settled)
        )
        num_batches = len(
            folders.list_glob_matches(spark, f"{changes.location}/batch_id=*")
        )
        if num_batches >= self.min_batches and pending_bytes >= base_bytes:
            changes.replace(
                self.settled.replace(_with_batch_id(self._merged(), batch_id)).limit(0)
            )

    def _merged(self) -> DataFrame:
        """Merge the base table with its pending changes.

        Base rows store the last compacted batch ID, so no batch is counted twice.
        """
        base_df = self.settled.read()
        (last_compacted_id,) = base_df.select("batch_id").first() or (-1,)
        pending_df = self.changes.read().filter(col("batch_id") > last_compacted_id)
        return _latest_per_product(base_df.unionByName(pending_df).drop("batch_id"))


def _latest_per_product(df: DataFrame) -> DataFrame:
    return dedup_by_order(df, ["product_id"], RECENCY, times_seen=F.sum("times_seen"))


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))
