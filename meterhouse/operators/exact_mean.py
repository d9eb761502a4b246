"""Exact means of arbitrary-precision decimal numbers.

Each number is split into 18-digit limbs on either side of the decimal point, and Spark sums each
limb position separately. Only the few sums per group are combined using Python's big integers.
"""

from decimal import MAX_PREC, Context, Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, struct

from meterhouse.functions.fields import NUMBER_PATTERN
from meterhouse.functions.quoting import full_match_sql, quoted

LIMB_DIGITS = 18


def exact_means(df: DataFrame, key: str, value_col: str, scale: int) -> DataFrame:
    """Return the ``mean`` of the plain decimal strings in ``value_col`` for each ``key``.

    The mean is rounded once to ``scale`` places, half away from zero, and returned as a double.
    Other strings are ignored, and a key with no valid numbers has a null mean.
    """
    numbers_df = df.selectExpr(
        f"{quoted(key)} AS key",
        f"if({full_match_sql(quoted(value_col), NUMBER_PATTERN)}, {quoted(value_col)}, NULL) AS number",
    )
    parts_df = numbers_df.selectExpr(
        "key",
        "if(startswith(number, '-'), -1, 1) AS sign",
        "ltrim('-', split_part(number, '.', 1)) AS whole",
        "split_part(number, '.', 2) AS fraction",
    )
    integer_limbs = f"int(length(whole) DIV {LIMB_DIGITS} + 1)"
    digits = f"concat(lpad(whole, {LIMB_DIGITS} * {integer_limbs}, '0'), fraction)"
    limb_array = f"regexp_extract_all({digits}, '.{{1,{LIMB_DIGITS}}}', 0)"
    limbs_df = parts_df.selectExpr(
        "key",
        "sign",
        f"{integer_limbs} AS whole_limbs",
        f"posexplode_outer({limb_array}) AS (place, limb)",
    )
    sums_df = limbs_df.groupBy("key", expr("whole_limbs - 1 - place AS power")).agg(
        expr(
            f"sum(CAST(sign * bigint(rpad(limb, {LIMB_DIGITS}, '0')) AS decimal(28))) AS total"
        ),
        expr("count(limb) AS count"),
    )

    # These two functions are nested so they are pickled by value and shipped with the tasks.
    def compute_mean(limb_sums: list[dict]) -> float | None:
        # Every number has exactly one limb at power 0.
        count = sum(limb["count"] for limb in limb_sums if limb["power"] == 0)
        if not count:
            return None
        base = Fraction(10**LIMB_DIGITS)
        total = sum(
            int(limb["total"]) * base ** limb["power"]
            for limb in limb_sums
            if limb["count"]
        )
        unscaled = int(abs(total) / count * 10**scale + Fraction(1, 2))
        return float(
            Decimal(-unscaled if total < 0 else unscaled).scaleb(
                -scale, Context(MAX_PREC)
            )
        )

    def compute_batch_means(groups: pa.Array) -> pa.Array:
        return pa.array(map(compute_mean, groups.to_pylist()), pa.float64())

    collected_sums = collect_list(struct("power", "total", "count"))
    mean = arrow_udf(compute_batch_means, "double")(collected_sums)
    return sums_df.groupBy(col("key").alias(key)).agg(mean.alias("mean"))
