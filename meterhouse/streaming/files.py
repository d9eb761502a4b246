"""Watch a folder and load each newly published trip file once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, substring_index
from pyspark.sql.streaming import StreamingQuery

from meterhouse import folders
from meterhouse.loading.monthly import MonthlyLoader
from meterhouse.services import Service
from meterhouse.sources.trip_files import open_trip_files
from meterhouse.streaming.running import start_stream

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# By default a stream ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def watch_trip_files(
    loader: MonthlyLoader,
    service: Service,
    arrivals: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load new files from the service's source folder in arrival order.

    The stream tracks which files it has seen and carries only their metadata. The loader then
    reads each batch of files in one scan, using each file's own header. Arrival time is the file's
    modification time, unless ``arrivals`` has an ``arrived_at`` for its ``file_name``.

    Corrupt files are reported and skipped. Any other read error stops the stream before it
    commits the batch, so a restart retries those files.
    """
    spark = loader.spark
    source_dir = f"{loader.source}/{service.name}"
    folders.create(spark, source_dir)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(
            pathGlobFilter=f"{service.table_name}_*.csv.gz", maxFileAge=MAX_FILE_AGE
        )
        .load(source_dir)
        .drop("content")
        .withColumn("file_name", substring_index("path", "/", -1))
    )

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        arrival_time = col("modificationTime").cast("timestamp_ntz")
        if arrivals is not None:
            files = files.join(
                arrivals.select("file_name", "arrived_at"), "file_name", "left"
            )
            arrival_time = coalesce("arrived_at", arrival_time)
        sorted_files = sorted(
            files.select(arrival_time, "file_name", "path", "length").collect()
        )
        entries = (folders.FileEntry(file.path, file.length) for file in sorted_files)
        loader.load_files(service, open_trip_files(spark, entries, loader.quoted))

    return start_stream(file_stream, loader.create_table(service), load_batch, every)
