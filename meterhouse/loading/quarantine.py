"""Split input files into valid rows and a quarantine table of invalid lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from meterhouse.services import TEXT_ID_TYPES, Service
from meterhouse.session import create_small_dataframe
from meterhouse.sources.trip_files import TripFile, run_on_readable_files
from meterhouse.sources.typed_csv import CsvReadOptions, read_validated_lines
from meterhouse.tables import Warehouse


def quarantine_bad_lines(
    warehouse: Warehouse, service: Service, files: Sequence[TripFile]
) -> DataFrame:
    """Overwrite ``SERVICE_good_rows`` and ``SERVICE_quarantine``, and return the latter.

    The quarantine records each invalid line's ``file_name``, ``line_number``, ``reason``,
    ``column_name`` and full ``line_text``. The files are parsed and written once. Line numbers
    are derived from per-block counts to avoid sorting. A corrupt file yields no valid rows and
    one entry with a null line number, the reason ``failed`` and the error as its text.
    """
    read_options = CsvReadOptions(service, TEXT_ID_TYPES)

    def split_by_validity(readable_files: list[TripFile]) -> tuple[DataFrame, str, str]:
        lines_df = read_validated_lines(warehouse.spark, readable_files, read_options)
        lines_df = lines_df.withColumn("line", expr("if(is_good, NULL, line)"))
        return lines_df, *warehouse.split(lines_df, f"{service.name}_lines", "is_good")

    (lines_df, valid_path, invalid_path), files = run_on_readable_files(
        files, split_by_validity
    )
    valid_schema = lines_df.select("filename", *read_options.schema).schema
    warehouse.link(f"{service.name}_good_rows", valid_path, valid_schema)

    reader = warehouse.spark.read.schema(lines_df.schema)
    block_window = Window.partitionBy("file_name").orderBy("block")
    blocks_df = (
        reader.parquet(valid_path, invalid_path)
        .groupBy("file_name", "block")
        .agg(count("*").alias("line_count"), F.max("ordinal").alias("last_ordinal"))
        .withColumn("last_line_number", F.sum("line_count").over(block_window))
    )
    numbered_df = (
        reader.parquet(invalid_path)
        .filter("line != ''")
        .join(blocks_df, ["file_name", "block"])
        .selectExpr(
            "file_name",
            "last_line_number - (last_ordinal - ordinal) AS line_number",
            "coalesce(reason, 'bad_value') AS reason",
            "bad_column AS column_name",
            "line AS line_text",
        )
    )
    failed_df = create_small_dataframe(
        warehouse.spark,
        ((file.name, "failed", file.damage) for file in files if file.damage),
        "file_name string, reason string, line_text string",
    )
    quarantine_df = numbered_df.filter("line_number > 1").unionByName(
        failed_df, allowMissingColumns=True
    )
    return warehouse.table(f"{service.name}_quarantine").replace(quarantine_df)
