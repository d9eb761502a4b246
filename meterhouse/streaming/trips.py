"""Streaming jobs that need per-trip state and therefore persist it in tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from meterhouse.operators.relational import join_nulls_equal
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.services import SERVICE_RIDE_KEY, Service
from meterhouse.streaming.running import start_stream
from meterhouse.tables import Warehouse
from meterhouse.warehouse.incremental import IncrementalFacts
from meterhouse.warehouse.staging import stage_services

PAYMENT_KEY = (*SERVICE_RIDE_KEY, "amount")


def track_fact_trips(
    facts: IncrementalFacts,
    raw_streams: Mapping[Service, DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert streams of raw trips into the fact table, handling arbitrarily late duplicates."""
    staged = stage_services(raw_streams)
    return start_stream(
        staged, facts.create(staged), lambda batch, _: facts.upsert(batch), every
    )


def track_payments(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``payment_ledger``, the source table for :func:`reversal_matches`.

    A charge can be reversed at any later time, so the ledger is append-only: each batch writes
    its charge and reversal counts per ride and amount to its own partitions.
    """
    ledger = warehouse.table("payment_ledger", partition_by=["kind", "batch_id"])
    payments = deliveries.filter("total_amount != 0").selectExpr(
        *SERVICE_RIDE_KEY,
        "abs(total_amount) AS amount",
        "if(total_amount < 0, 'reversal', 'charge') AS kind",
    )

    def build_ledger_entries(df: DataFrame, batch_id: int) -> DataFrame:
        grouped = df.groupBy(*PAYMENT_KEY, "kind")
        return grouped.agg(expr("count(*) AS copies"), expr(f"{batch_id}L AS batch_id"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.replace_partitions(
            build_ledger_entries(batch, batch_id), clustered=False
        )

    ledger.ensure(build_ledger_entries(payments, 0).schema)
    return start_stream(payments, ledger, write_batch, every)


def reversal_matches(warehouse: Warehouse) -> DataFrame:
    """Reconcile the recorded reversals against charges with the same ride and amount.

    Reversals are rare and partitioned separately, so a semi join finds their charges in one scan.
    """
    ledger = warehouse.read("payment_ledger")
    reversal_keys = ledger.filter("kind = 'reversal'").select(*PAYMENT_KEY)
    return (
        join_nulls_equal(
            ledger, broadcast_if_small(reversal_keys), PAYMENT_KEY, "left_semi"
        )
        .groupBy(*PAYMENT_KEY)
        .agg(
            expr("sum(if(kind = 'reversal', copies, 0)) AS reversal_rows"),
            expr("sum(if(kind = 'charge', copies, 0)) AS charge_rows"),
        )
        .withColumn("unmatched_rows", expr("greatest(reversal_rows - charge_rows, 0)"))
    )
