"""Stratified samples of an exact size, without ranking a whole stratum in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.keys import fingerprint
from meterhouse.operators.relational import join_nulls_equal
from meterhouse.operators.sizes import broadcast_if_small

BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each stratum's rows, rounded up, and add a sampling ``weight``.

    Each row's unique ``key`` is hashed with the seed and the lowest hashes are selected, so the
    sample does not depend on row order. Counting rows per bucket of leading hash bits identifies
    each stratum's cutoff bucket. Only rows up to that bucket are shuffled, and each bucket is
    ranked independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    ratio = Fraction(str(fraction))
    sample_size_sql = (
        f"(CAST(stratum_size AS decimal(20,0)) * {ratio.numerator} + {ratio.denominator - 1})"
        f" DIV {ratio.denominator}"
    )
    sample_hash = xxhash64(lit(seed), fingerprint(key))
    hashed = df.withColumns(
        {"lot": sample_hash, "bucket": shiftright(sample_hash, 64 - BUCKET_BITS)}
    )

    stratum_window = Window.partitionBy(*strata)
    cutoff_buckets = checkpoint_to_storage(
        hashed.groupBy(*strata, "bucket")
        .count()
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("bucket")) - col("count"),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("quota", expr(sample_size_sql))
        .filter("ahead < quota AND quota <= ahead + count")
        .withColumnRenamed("bucket", "last_bucket")
    )
    bucket_window = Window.partitionBy("bucket", *strata).orderBy("lot", *key)
    return (
        join_nulls_equal(hashed, broadcast_if_small(cutoff_buckets), strata)
        .filter("bucket <= last_bucket")
        .withColumn("place", row_number().over(bucket_window))
        .filter("bucket < last_bucket OR ahead + place <= quota")
        .select(*df.columns, expr("stratum_size / quota AS weight"))
    )
