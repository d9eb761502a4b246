"""Per-key time series operators that never sort all of a key's rows in one task.

Times are wall-clock times in whole seconds. Rows are pre-aggregated per key and second, or per
key and slot, before any window function runs. A window then covers one day of seconds, or one row
per day or slot, so its size is bounded by the time range rather than the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, expr, lag, lead, to_date

from meterhouse.functions.times import day_range, time_bucket_start


def with_next_event(
    df: DataFrame, key: str, time: str, events: DataFrame, result: str
) -> DataFrame:
    """Add to each row the time of its key's first strictly later event (a forward as-of join).

    ``events`` has two columns, a key and a time. The lookahead is unbounded, and ``result``
    is null if there is no later event.
    """
    timeline = (
        events.toDF(key, time)
        .selectExpr(key, time, f"{time} AS event", "false AS is_asked")
        .union(df.selectExpr(key, time, "NULL", "true"))
        .filter(f"{key} IS NOT NULL AND {time} IS NOT NULL")
        .withColumn("day", to_date(time))
    )

    def find_next_event(order_col: str, *partition_cols: str) -> DataFrame:
        lookahead_window = Window.partitionBy(key, *partition_cols).orderBy(
            desc(order_col)
        )
        lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
        first_events = timeline.groupBy(key, *partition_cols, order_col).agg(
            expr("min(event) AS event"), expr("bool_or(is_asked) AS is_asked")
        )
        with_next = first_events.withColumn(
            f"after_{order_col}", F.min("event").over(lookahead_window)
        )
        return with_next.filter("is_asked").drop("event", "is_asked")

    next_events = (
        find_next_event(time, "day")
        .join(find_next_event("day"), [key, "day"])
        .selectExpr(key, time, f"coalesce(after_{time}, after_day) AS {result}")
    )
    return df.join(next_events, [key, time], "left").select(*df.columns, result)


def daily_peak_overlap(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return, per key and ``day``, the peak number of concurrent intervals and its earliest time.

    An interval is open from its start inclusive to its end exclusive, on every day it spans.
    The result has ``peak`` and ``peak_at``, and no row for a day without an open interval.
    """
    deltas = (
        intervals.filter(f"{start_col} < {end_col}")
        .selectExpr(
            key, f"stack(2, {start_col}, 1L, {end_col}, -1L) AS (moment, change)"
        )
        .groupBy(key, "moment")
        .agg(expr("sum(change) AS change"))
        .withColumn("day", to_date("moment"))
    )
    intraday_window = Window.partitionBy("day", key).orderBy("moment")
    daily_stats = (
        deltas.withColumn("rise", F.sum("change").over(intraday_window))
        .withColumn("elapsed", expr("moment - CAST(day AS timestamp_ntz)"))
        .groupBy("day", key)
        .agg(
            expr("sum(change) AS net_change"),
            expr("max(struct(rise, -elapsed AS earliness)) AS top"),
            expr("min(elapsed) = INTERVAL '0' SECOND AS changes_at_midnight"),
        )
    )
    daily_window = Window.partitionBy(key).orderBy("day")
    daily_stats = daily_stats.withColumns(
        {
            "closing": F.sum("net_change").over(daily_window),
            "next_day": lead("day").over(daily_window),
        }
    )
    # Forward-fill each day's closing count across the following days that have no changes.
    last_day_sql = "if(closing > 0, date_sub(next_day, 1), day)"
    filled = daily_stats.withColumn("covered", explode(day_range("day", last_day_sql)))
    use_intraday_peak = "covered = day AND (top.rise > 0 OR changes_at_midnight)"
    opening_count = "closing - if(covered = day, net_change, 0)"
    return filled.selectExpr(
        key,
        "covered AS day",
        f"{opening_count} + if({use_intraday_peak}, top.rise, 0) AS peak",
        f"CAST(covered AS timestamp_ntz) - if({use_intraday_peak}, top.earliness, INTERVAL '0' SECOND)"
        " AS peak_at",
    ).filter("peak > 0")


def activity_slots(
    events: DataFrame, key: str, time: str, gap_seconds: int
) -> DataFrame:
    """Aggregate batch or streaming events per key and ``slot``, a time bucket of ``gap_seconds``.

    No gap within a slot exceeds the session gap, so :func:`sessions_from_slots` needs only its
    ``first_event``, ``last_event`` and ``events``.
    """
    return events.groupBy(key, time_bucket_start(time, gap_seconds).alias("slot")).agg(
        expr(f"min({time}) AS first_event"),
        expr(f"max({time}) AS last_event"),
        expr("count(*) AS events"),
    )


def sessions_from_slots(slots: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge slots into sessions, which end after more than ``gap_seconds`` of inactivity."""
    slot_window = Window.partitionBy(key).orderBy("slot")
    idle_seconds = (col("first_event") - lag("last_event").over(slot_window)).cast(
        "bigint"
    )
    return (
        slots.withColumn("pause", idle_seconds)
        .withColumn("session", count_if(col("pause") > gap_seconds).over(slot_window))
        .groupBy(key, "session")
        .agg(
            expr("min(first_event) AS first_event"),
            expr("max(last_event) AS last_event"),
            expr("sum(events) AS events"),
        )
        .drop("session")
    )
