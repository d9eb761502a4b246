"""Tests for streaming queries across restarts and replayed micro-batches."""

import os
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.loading.monthly import MonthlyLoader
from meterhouse.plans import inputs
from meterhouse.plans.statements import statement
from meterhouse.services import SERVICES, YELLOW, union_services
from meterhouse.session import create_small_dataframe
from meterhouse.sources.dataset import SCHEMAS
from meterhouse.streaming import aggregates, trips
from meterhouse.streaming.catalog import ProductCatalog
from meterhouse.streaming.files import watch_trip_files
from meterhouse.streaming.running import replay_table
from meterhouse.warehouse.incremental import IncrementalFacts
from tests.builders import (
    DEFAULT_PICKUP_TIME,
    EDGE_CASE_RESPONSE_BODIES,
    Stop,
    collect_multiset,
    list_data_files,
    clear_catalog,
    write_source_file,
    make_trip,
    values,
)
from tests.comparing import assert_same_table, run_sql

STREAMED_TABLES = ("green_tripdata", "yellow_tripdata", "product_responses")


def raw(streams):
    return {service: streams[service.table_name] for service in SERVICES}


# Maps each SQL statement name to two functions: one starts the stream, the other reads its sink.
STREAMS = {
    "stream_fact_trips": (
        lambda warehouse, streams, _: trips.track_fact_trips(
            IncrementalFacts(warehouse, "week"), raw(streams)
        ),
        lambda warehouse: IncrementalFacts(warehouse, "week").read(),
    ),
    "stream_reversal_matches": (
        lambda warehouse, streams, _: trips.track_payments(
            warehouse, union_services(raw(streams))
        ),
        trips.reversal_matches,
    ),
    "stream_zone_busy_periods": (
        lambda warehouse, streams, _: aggregates.track_busy_periods(
            warehouse, YELLOW, raw(streams)[YELLOW]
        ),
        lambda warehouse: aggregates.busy_periods(warehouse, YELLOW),
    ),
    "stream_borough_demand": (
        lambda warehouse, streams, zones_df: aggregates.track_borough_demand(
            warehouse, union_services(raw(streams)), zones_df
        ),
        lambda warehouse: warehouse.read("borough_demand").drop("month"),
    ),
    "stream_product_catalog": (
        lambda warehouse, streams, _: ProductCatalog(warehouse, min_batches=2).track(
            streams["product_responses"]
        ),
        lambda warehouse: ProductCatalog(warehouse).read(),
    ),
}


def inject_failure_before_commit(patch):
    """Make streams fail after writing a micro-batch but before committing it, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise Stop

        return original_foreach_batch(writer, process_batch_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, warehouse, datasets, tmp_path, monkeypatch, name
):
    data_dir, (start_stream, read_sink) = datasets["awkward"], STREAMS[name]

    def write_source_batch(batch_index):
        for table in STREAMED_TABLES:
            arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table[batch_index::2], tmp_path / table / f"{batch_index}.parquet"
            )

    def run_stream():
        streams = {
            table: spark.readStream.schema(SCHEMAS[table]).parquet(
                str(tmp_path / table)
            )
            for table in STREAMED_TABLES
        }
        start_stream(
            warehouse, streams, inputs.zones(spark, data_dir)
        ).awaitTermination()

    write_source_batch(0)
    run_stream()
    assert not read_sink(warehouse).isEmpty()
    write_source_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inject_failure_before_commit(patch)
        run_stream()
    clear_catalog(warehouse)
    run_stream()
    assert_same_table(read_sink(warehouse), run_sql(data_dir, statement(name)))


def test_catalog_batch_rewrites_no_files_until_compaction(spark, warehouse, tmp_path):
    catalog = ProductCatalog(warehouse, min_batches=2)
    schema = SCHEMAS["product_responses"]

    def ingest_responses(response_id, *bodies):
        responses = [(response_id, DEFAULT_PICKUP_TIME, 200, body) for body in bodies]
        create_small_dataframe(spark, responses, schema).write.parquet(
            str(tmp_path), "append"
        )
        catalog.track(
            spark.readStream.schema(schema).parquet(str(tmp_path))
        ).awaitTermination()

    ingest_responses(5, *EDGE_CASE_RESPONSE_BODIES)
    ingest_responses(6, '{"products": [{"id": 1, "price": 6}]}')
    compacted_files = list_data_files(catalog.settled)
    assert compacted_files and not list_data_files(catalog.changes)
    ingest_responses(4, '{"products": [{"id": 1, "price": 4}]}')
    assert list_data_files(catalog.settled) == compacted_files
    assert set(collect_multiset(catalog.read().drop("fetched_at"))) == {
        (1, "N/A", 6, 3),
        (2, "last", 2, 1),
        (3, None, 3, 1),
    }


def test_watched_files_load_once_in_order_of_arrival(warehouse, tmp_path, monkeypatch):
    loader = MonthlyLoader(warehouse, str(tmp_path / "watched folder"))
    clock = count(10**9, 10**7)

    def add_source_file(month, lines):
        mtime = next(clock)
        os.utime(write_source_file(loader.source, month, lines), (mtime, mtime))

    add_source_file("2019-03", [make_trip(tip_amount=3.0), make_trip(tip_amount=3.0)])
    add_source_file("2019-02", [make_trip(vendorid=2), "a bad line"])
    add_source_file("2019-01", [make_trip(tip_amount=1.0)])
    watch_trip_files(loader, YELLOW).awaitTermination()

    add_source_file("2019-01", [make_trip(vendorid=4)])
    add_source_file("2019-04", [make_trip(), make_trip(vendorid=2, tip_amount=4.0)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inject_failure_before_commit(patch)
        watch_trip_files(loader, YELLOW).awaitTermination()
    watch_trip_files(loader, YELLOW).awaitTermination()
    assert values(loader.table(YELLOW).read(), "tip_amount") == [3.0, 3.0, 4.0]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path, files):
    spark.range(100, numPartitions=files).write.parquet(str(tmp_path / "table"))
    batches = []
    (
        replay_table(spark, str(tmp_path / "table"), "id bigint")
        .writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_multiset(batch_df))
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "progress"))
        .awaitTermination()
    )
    assert len(batches) == 3
    assert sum(batches, Counter()) == collect_multiset(spark.range(100))
