"""Read and write lookup tables, such as taxi zones, as CSV with a header and quoted strings."""

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.quoting import literal, quoted
from meterhouse.sources.dataset import SCHEMAS
from meterhouse.tables import Table

# Quotes are escaped by doubling, and whitespace is preserved.
QUOTED_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write a lookup table as a single CSV file in the new folder ``path``, quoting all strings.

    Nulls are written as unquoted empty fields. Spark's CSV writer cannot do this: it either
    quotes everything, including nulls, or uses minimal quoting.
    """

    def format_field_sql(name: str, data_type: str) -> str:
        quoted_value_sql = f"""concat('"', replace({quoted(name)}, '"', '""'), '"')"""
        return f"coalesce({quoted_value_sql if data_type == 'string' else f'string({quoted(name)})'}, '')"

    def to_csv_lines(source_df: DataFrame, sort_order: int) -> DataFrame:
        fields = ", ".join(starmap(format_field_sql, source_df.dtypes))
        return source_df.selectExpr(
            f"{sort_order} AS place", f"concat_ws(',', {fields}) AS line"
        )

    header_exprs = (f"{literal(name)} AS {quoted(name)}" for name in df.columns)
    header = df.sparkSession.range(1).selectExpr(*header_exprs)
    sorted_lines = (
        to_csv_lines(header, 0)
        .union(to_csv_lines(df, 1))
        .coalesce(1)
        .sortWithinPartitions("place")
    )
    sorted_lines.select("line").write.text(path)


def read_lookup_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a lookup CSV, inferring the schema if none is provided.

    Only an unquoted empty field is null; ``""``, ``NA`` and ``NULL`` are read as strings.
    """
    reader = spark.read.options(**QUOTED_CSV, multiLine=True, nullValue="\0")
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=False
    )


def load_zone_lookup(table: Table, path: str) -> DataFrame:
    """Create or replace the zone lookup table from its CSV file."""
    return table.replace(
        read_lookup_csv(table.spark, path, SCHEMAS["taxi_zone_lookup"])
    )
