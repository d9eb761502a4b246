"""A distributed Bloom filter, stored as a table of 64-bit words so it can outgrow one machine.

All bits for a key fall in one word (Putze, Sanders and Singler, WEA 2007), so building the
filter is an aggregation and probing it is a single join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterhouse.functions.keys import fingerprint
from meterhouse.operators.sizes import broadcast_if_small

# Four keys per word and six bits per key give a false positive rate of about 1 in 250.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6
MIN_WORDS = 1024


def build_filter(df: DataFrame, key: Sequence[str], expected_keys: int) -> DataFrame:
    """Build a Bloom filter over the keys of ``df``, using about two bytes per key."""
    word_count = max(MIN_WORDS, expected_keys // KEYS_PER_WORD)
    grouped = _with_word_and_mask(df, key, word_count).groupBy("word")
    return grouped.agg(
        expr("bit_or(mask) AS bits"), expr(f"{word_count}L AS word_count")
    )


def probe_filter(
    df: DataFrame, key: Sequence[str], bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true for keys in the filter, with occasional false positives."""
    first_row = bloom_df.select("word_count").first()
    if first_row is None:
        return df.withColumn(output_col, lit(False))
    return (
        _with_word_and_mask(df, key, first_row.word_count)
        .join(broadcast_if_small(bloom_df.select("word", "bits")), "word", "left")
        .select(*df.columns, expr(f"(bits & mask) <=> mask AS {output_col}"))
    )


def _with_word_and_mask(
    df: DataFrame, key: Sequence[str], word_count: int
) -> DataFrame:
    """Add the ``word`` index and bit ``mask`` for each row's key."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64(key_hash), {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    return df.withColumn("key_hash", fingerprint(key)).selectExpr(
        "*",
        f"pmod(key_hash, {word_count}L) AS word",
        f"{' | '.join(bit_exprs)} AS mask",
    )
