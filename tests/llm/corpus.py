"""Builders for small test corpora. All text is synthetic, including low-quality and toxic samples."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from meterhouse.session import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
SHORT_WORDS = "the of and to a in is it".split()
# Covers null, empty and whitespace-only text, null ids, a duplicate row and one id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (None, "a text without an id"),
    (None, None),
    (9004, "Twice the Same Row"),
    (9004, "Twice the Same Row"),
    (9005, "one id"),
    (9005, "two texts: ÄÖ\u00a0ß 日本語 \U0001f600 \x00\x1c"),
]
# The operators' output and intermediate column names, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "before content count derived digest emptied fingerprint found ids label length lines matches "
    "node offset origin place QUALITY rank region route row_key shard size slot start stripe "
    "toxicity version a.b c`d"
).split()


def words(chance, count):
    """Generate random words in which repeated 5-grams are unlikely."""
    return [
        (
            chance.choice(SHORT_WORDS)
            if chance.random() < 0.3
            else "".join(chance.choices(SYLLABLES, k=chance.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_sentence(chance):
    return " ".join(words(chance, chance.randint(6, 14))).capitalize() + "."


def prose(chance, lines=4):
    return "\n".join(
        f"{generate_sentence(chance)} {generate_sentence(chance)}" for _ in range(lines)
    )


def generate_long_text(seed=0, count=400_000):
    """Return text that exceeds a task's chunk size."""
    return " ".join(words(random.Random(seed), count))


def documents(spark, rows, partitions=3):
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def add_conflicting_columns(df):
    """Add columns with conflicting names, set to null in about half of the rows."""
    value = when(F.hash(*df.columns) % 2 == 0, "mine")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, value))


def to_multiset(rows, *columns):
    """Return the given columns of collected rows as a multiset, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(to_hashable([row[name] for name in columns]) for row in rows)


def assert_preserves_columns(input_df, result_rows, *replaced_columns):
    """Assert that the collected rows preserve every input column except ``replaced_columns``."""
    columns = [
        name for name in input_df.columns if name.lower() not in replaced_columns
    ]
    assert to_multiset(result_rows, *columns) == to_multiset(
        input_df.collect(), *columns
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over views of the dataset's corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))
