"""Exact percentiles that never hold a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Return each group's ``value_count`` and one percentile per named fraction.

    A percentile between two values is interpolated, or is the lower one if ``interpolate`` is false.

    Rows are first aggregated into a histogram, and percentiles are computed from the cumulative
    count. This suits low-cardinality values, such as whole seconds: a group then needs only one
    row per distinct value, regardless of its size.
    """
    value_window = Window.partitionBy(*group_by).orderBy(value_col)
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_by, value_col)
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(running_window),
                "in_all": F.sum("count").over(full_window),
            }
        )
    )

    def percentile(fraction: float) -> Column:
        lower = (
            f"min(if(so_far > floor({fraction}d * (in_all - 1)), {value_col}, NULL))"
        )
        if not interpolate:
            return expr(lower)
        upper = f"min(if(so_far > ceil({fraction}d * (in_all - 1)), {value_col}, NULL))"
        return expr(
            f"{lower} + ({upper} - {lower}) * ({fraction}d * (sum(count) - 1) % 1)"
        )

    return histogram.groupBy(*group_by).agg(
        expr("sum(count) AS value_count"),
        *(percentile(fraction).alias(name) for name, fraction in fractions.items()),
    )
